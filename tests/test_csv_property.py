"""Property: splitting a line written by a CSV writer gives back the written fields."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faresight.functions.csv_text import csv_fields

FIELD = st.text(alphabet=st.sampled_from(list('ab1 ,"xé.')), max_size=12)
ROW = st.lists(FIELD, min_size=1, max_size=6)


def _line(fields):
    out = io.StringIO()
    csv.writer(out, quotechar='"', doublequote=True, lineterminator="").writerow(fields)
    return out.getvalue()


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_split_inverts_csv_writer(spark, rows):
    # a single empty field is written as an empty line, which reads back as one empty field
    lines = [_line(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, fields in enumerate(rows):
        assert got[i] == fields, (lines[i], got[i], fields)
