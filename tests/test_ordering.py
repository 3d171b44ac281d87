"""Global order operators: exact positions whatever the partitioning, trailing
windows across chunk boundaries and per-group positions of a hot group."""

import numpy as np
import pandas as pd

from truthgauge.operators.ordering import global_position, group_position, trailing_mean


def test_global_position_is_exact(spark):
    rng = np.random.default_rng(1)
    ts = rng.integers(0, 50, 3000)
    df = spark.createDataFrame([(int(i), int(t)) for i, t in enumerate(ts)], "id bigint, t bigint").repartition(7)
    out = global_position(df, ["t", "id"], "pos", partitions=5).toPandas()
    expect = pd.DataFrame({"id": range(3000), "t": ts}).sort_values(["t", "id"]).reset_index(drop=True)
    expect["pos"] = range(3000)
    merged = out.merge(expect, on=["id", "t"], suffixes=("", "_e"))
    assert len(merged) == 3000 and (merged.pos == merged.pos_e).all()


def test_trailing_mean_across_chunks(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, None, 7.0, 8.0, 9.0, 10.0, 11.0, 12.0, 13.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "pos bigint, v double")
    out = trailing_mean(df, "v", "pos", 5, "ma", chunk_rows=4).orderBy("pos").collect()
    s = pd.Series(vals, dtype="float64")
    expect = s.rolling(5).mean()
    for r, e in zip(out, expect):
        assert (r.ma is None and np.isnan(e)) or abs(r.ma - e) < 1e-12


def test_group_position_with_hot_group(spark):
    rows = [("hot", i) for i in range(2000)] + [("a", i) for i in range(5)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, k bigint").repartition(6)
    out = group_position(df, ["g"], ["k"], "p").toPandas()
    for g, grp in out.groupby(out.g.fillna("<null>")):
        assert sorted(grp.p) == list(range(len(grp)))
        assert (grp.sort_values("k").p.values == np.arange(len(grp))).all()
