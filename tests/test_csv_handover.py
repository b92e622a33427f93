"""Tables handed over as CSV come back unchanged."""

from __future__ import annotations

import pytest

from loanlens.plans import prepare, training
from loanlens.session import job_dir
from loanlens.sources.exact_csv import read_exact_csv, write_exact_csv
from loanlens.sources.tables import folder_tag


def test_odd_values_survive(spark, tmp_path):
    # Made-up texts that CSV readers tend to change.
    texts = [None, "", "NA", "null", "\\N", "\\e", "\\", "\\\\n", "a\nb", "a\r\nb", "\r", '"', 'say "x", y', " padded ", "\t", "é 漢 🙂", "1.0", '""', "\\s"]
    rows = [(i, t, [0.1 + 0.2, 3.0, None, 1e-300, -0.0][i % 5], t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "k long, t string, x double, last string")
    for _ in range(2):
        write_exact_csv(df.repartition(3), str(tmp_path / "out"))
    back = read_exact_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect())) == rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_processed_tables_are_handed_over(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    found = prepare.csv_handover(spark, folder).toPandas()
    p = prepare.prepared_from_folder(spark, folder)
    types = {}
    for name, df in (("processed_train", p.train), ("processed_oot", p.oot)):
        columns = found[found["table_name"] == name].sort_values("position")
        df = df.select(*columns["column_name"])
        back = read_exact_csv(spark, f"{job_dir(spark, 'handover', folder_tag(folder))}/{name}", df.schema)
        assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()
        assert (columns["row_count"] == df.count()).all() and columns["column_name"].iloc[0] == "DUMMY_ID"
        types[name] = dict(zip(columns["column_name"], columns["column_type"], strict=True))
    assert types["processed_train"] == types["processed_oot"]


def test_only_wide_text_features_are_hashed(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "wide string, narrow string")
    assert training.wide_categories(df, ["wide", "narrow"], limit=3) == []
    assert training.wide_categories(df, ["wide", "narrow"], limit=2) == ["wide"]
