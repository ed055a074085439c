"""Season alerts, batch by batch, against a plain loop over all records."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from panelcast.sources.conditions import ENTITY_WEEK, condition_rows
from panelcast.streaming import alerts as A
from panelcast.streaming.conditions import load_ranges


def by_hand(records):
    clock = records.agg(F.max("loaded_at")).first()[0]
    weeks = defaultdict(dict)
    rows = condition_rows(records, also=["week_ending"]).where("year is not null and week is not null")
    for r in rows.collect():
        ending = datetime.strptime(r.week_ending, "%Y-%m-%d")
        if r.loaded_at < ending + timedelta(days=3):
            own = weeks[tuple(r[c] for c in ENTITY_WEEK)]
            own["ending"] = max(ending, own.get("ending", ending))
            load = r.loaded_at, r.record_id, r.pct
            own[r.condition] = max(load, own.get(r.condition, load), key=lambda x: x[:2])

    def share(key):
        pcts = [weeks.get(key, {}).get(label, (0, 0, None))[2] for label in ("GOOD", "EXCELLENT")]
        return None if None in pcts else sum(pcts)

    found = {}
    for key in list(weeks):
        *entity, week = key
        before, now = share((*entity, week - 1)), share(key)
        if before is not None and now is not None and now - before <= -15:
            found[(*key, "drop")] = now - before
        after = (*entity, week + 1)
        if 28 <= week + 1 <= 35 and after not in weeks and clock >= weeks[key]["ending"] + timedelta(days=10):
            found[(*after, "late")] = None
    return found


@pytest.mark.parametrize(("folder", "parts"), [("sf0.01", 1), ("sf0.01", 4), ("odd", 3)])
def test_alerts_do_not_depend_on_the_batches(spark, data_dir, out_dir, folder, parts):
    records = spark.read.parquet(f"{data_dir}/{folder}/condition_records.parquet")
    for i, part in enumerate(load_ranges(records, parts)):
        for _ in range(1 + (i == 1)):  # a batch that is run again raises nothing twice
            A.watch_batch(records.where(part), i, out_dir)
    rows = A.alerts_table(spark, out_dir, ended=True).collect()
    got = {tuple(r[c] for c in A.ALERT): r.change for r in rows}
    want = by_hand(records)
    assert len(rows) == len(got) > 0 and set(got) == set(want)
    assert all(got[k] == (None if v is None else pytest.approx(v)) for k, v in want.items())


def test_no_records(spark, data_dir, out_dir):
    records = spark.read.parquet(f"{data_dir}/odd/condition_records.parquet")
    assert A.alerts_table(spark, out_dir).count() == 0
    A.watch_batch(records.where("statisticcat_desc = 'PROGRESS'").limit(5), 0, out_dir)
    assert A.alerts_table(spark, out_dir, ended=True).count() == 0
