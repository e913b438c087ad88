"""Clinic CSV files read record by record. All names and numbers are made up for the test."""

import pytest

from caresift.operators import steps
from caresift.session import stored
from caresift.sources.extract_files import extract_records

FILES = {
    "0012/may 1+2.csv": '﻿MRN,Name\r\n007,"Doe, ""J"""\r\n8,\r\n9,""\r\n1,2,3\r\n\r\n4\r\n',
    "0012/june.csv": 'Name,MRN\n"two\nlines",5\nbob,6',
    "C2/june.csv": "MRN\n1\n2\n",
}


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("extracts")
    for name, text in FILES.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return extract_records(spark, str(folder))


@pytest.mark.parametrize("second", ["name,mrn\nbob,2\n", "mrn,name\n2,bob,x\n", "mrn,name\n2\n"])
def test_extract_step_refuses_files_that_do_not_fit(spark, tmp_path, second):
    (tmp_path / "a.csv").write_text("mrn,name\n1,ann\n")
    (tmp_path / "b.csv").write_text(second)
    with pytest.raises(Exception):
        steps.read_extract(spark, str(tmp_path)).collect()
