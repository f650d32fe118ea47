"""Column -> Column helpers: action curves, time keys, casts, grades and calendars."""
