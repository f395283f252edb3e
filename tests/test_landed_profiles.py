from collections import Counter

from pyspark.sql import functions as F

from faresight.plans import landed_profiles as lp
from faresight.plans.yellow_loads import DECLARED, clean_trips
from faresight.sources.tables import read_table


def test_profiles_after_each_file(spark, odd, scratch_dir, monkeypatch):
    deliveries, lines = read_table(spark, odd, "yellow_deliveries"), read_table(spark, odd, "yellow_csv_lines")
    names = {r.file_name for r in lines.select("file_name").distinct().collect()}
    landed = []
    for d in sorted(deliveries.collect(), key=lambda d: (d.landed_at, d.delivery_id)):
        if d.file_name in names and d.file_name not in [f for _, f in landed]:
            landed.append((d.delivery_id, d.file_name))
    rows = clean_trips(lines).collect()

    early = deliveries.where(F.col("delivery_id") == landed[0][0])
    assert lp.update_profiles(early, lines, scratch_dir) == 1
    seen = []
    read = lp.file_profiles
    monkeypatch.setattr(lp, "file_profiles", lambda new: seen.extend(r.file_name for r in new.select("file_name").distinct().collect()) or read(new))
    assert lp.update_profiles(deliveries, lines, scratch_dir) == len(landed) - 1
    assert sorted(seen) == sorted(f for _, f in landed[1:])  # earlier files are not read again
    assert lp.update_profiles(deliveries, lines, scratch_dir) == 0

    found = {(r.delivery_id, r.column_name): r for r in lp.landed_profiles(spark, scratch_dir).collect()}
    assert len(found) == len(landed) * len(DECLARED)
    for i, (delivery, name) in enumerate(landed):
        files = {f for _, f in landed[: i + 1]}
        own = [r for r in rows if r.file_name in files]
        for column, kind in DECLARED.items():
            got, values = found[delivery, column], [r[column] for r in own if r[column] is not None]
            assert (got.file_name, got.rows, got.filled) == (name, len(own), len(values))
            assert abs(got.distinct_values - len(set(values))) <= 0.05 * len(set(values))
            if not values or kind not in ("bigint", "double"):
                assert got.median is None
            else:
                assert got.median in Counter(values)
                assert sum(v <= got.median for v in values) >= 0.49 * len(values) <= sum(v >= got.median for v in values)
