"""CSV records with line breaks in fields, and the replay of load requests."""

import csv
import datetime as dt
import io
import random

import pytest
from faresight.sources.csv_records import read_csv_records
from faresight.sources.tables import read_table


def test_unclosed_quote_fails(spark, scratch_dir):
    with open(f"{scratch_dir}/bad.csv", "w") as f:
        f.write('a,b\n1,"open\n2,x\n')
    with pytest.raises(Exception, match="unclosed quote"):
        read_csv_records(spark, f"{scratch_dir}/bad.csv").collect()
