"""ISD and Jaz parsing of small made-up files, including the awkward variants."""

from __future__ import annotations

import datetime as dt

from solarlens.sources.spectra import parse_isd, parse_jaz

# Made-up instrument files for the tests.
BASE = (
    "[Curve Information]\nName=ignored\n[Measurement Conditions]\nIntegrationTime [ms]=120\n"
    "CCDTemperature=-10.1 C\nDCCCDTemperature=-10.0 C\n[Results]\nPhotometric [lx]=54000\nCCT [K]=5600\n"
    "ColorCoordinates/x=0.33\nCRI/CRI01=99.1\n[General Information]\nDate=2/7/2019\nTime=1:05:09 PM\n"
    "Data\n280\t0.001\n300\t0.01\n"
)


def files_df(spark, contents):
    rows = [(i, f"/landing/spectra/site/2019/0207/f{i}.ISD", bytearray(c)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, path string, content binary")


def parse(spark, *texts):
    contents = [t if isinstance(t, bytes) else t.encode("utf-8") for t in texts]
    return {r.file_id: r for r in parse_isd(files_df(spark, contents)).collect()}


def test_base_file(spark):
    r = parse(spark, BASE)[0]
    assert r.valid and r.error is None
    assert r.measured_at == dt.datetime(2019, 2, 7, 13, 5, 9)
    assert r.ccd_temp == -10.1 and r.dc_ccd_temp == -10.0
    assert r.measurement_conditions["IntegrationTime"] == "120"
    assert r.results == {"Photometric": "54000", "CCT": "5600", "ColorCoordinates/x": "0.33", "CRI/CRI01": "99.1"}
    assert [(s.wl, s.ird) for s in r.spectrum] == [(280.0, 0.001), (300.0, 0.01)]
    assert r.ird_text == ["0.001", "0.01"]


def test_variants(spark):
    crlf = BASE.replace("\n", "\r\n")
    wrong_first = "[Something]\n" + BASE
    bad_byte = BASE.encode("utf-8").replace(b"Name=ignored", b"Name=ign\xffored")
    unknown = BASE.replace("CCT [K]=5600\n", "CCT [K]=5600\n[Calibration]\nExtra=1\n")
    repeated_key = BASE.replace("CCT [K]=5600\n", "CCT [K]=5600\nCCT [K]=5700\n")
    repeated_wl = BASE + "280\t0.005\n"
    second_eq = BASE.replace("ColorCoordinates/x=0.33", "Formula=a=b")
    bad_date = BASE.replace("Date=2/7/2019", "Date=31/31/2019")
    no_samples = BASE.split("Data\n")[0] + "Data\n"
    got = parse(spark, crlf, wrong_first, bad_byte, unknown, repeated_key, repeated_wl, second_eq, bad_date,
                no_samples)
    assert got[0].valid and [s.wl for s in got[0].spectrum] == [280.0, 300.0]
    assert not got[1].valid and got[1].error and got[1].spectrum is None and got[1].results is None
    assert got[2].valid
    assert got[3].results["Extra"] == "1" and got[3].results["CCT"] == "5600"
    assert got[4].results["CCT"] == "5700"
    assert [(s.wl, s.ird) for s in got[5].spectrum] == [(280.0, 0.005), (300.0, 0.01)]
    assert got[5].ird_text == ["0.005", "0.01"]
    assert got[6].results["Formula"] == "a=b"
    assert got[7].measured_at is None
    assert got[8].spectrum == []


def test_jaz(spark):
    jaz = ("SpectralSuite Data File\n>>>>>Begin Processed Spectral Data<<<<<\n280.5\t0.002\n281.0\t0.003\n"
           ">>>>>End Processed Spectral Data<<<<<\n")
    no_marker = "SpectralSuite Data File\n280.5\t0.002\n"
    rows = [(1, "/x/a.txt", bytearray(jaz.encode())), (2, "/x/b.txt", bytearray(no_marker.encode()))]
    df = spark.createDataFrame(rows, "file_id long, path string, content binary")
    got = {r.file_id: r for r in parse_jaz(df).collect()}
    assert got[1].valid and got[1].n_samples == 2 and got[1].spectrum[0].wl == 280.5
    assert not got[2].valid and got[2].spectrum is None and got[2].n_samples == 0
