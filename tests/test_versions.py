"""Labels of job sheets and the KPIs that uploaded files can give."""

from __future__ import annotations

from pathlib import Path

from wellmetrics.plans import headers, versions


def test_spellings_share_the_label_of_most_rows(spark):
    values = ["Región Sur", "region  sur", "REGIÓN SUR ", "Región Sur", "Norte", " ", None]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "region string, n int")
    labels = versions.label_table(df, ("region",))
    got = {r["value"]: (r["label"], r["rows"], r["spellings"]) for r in labels.collect()}
    assert got == {**{v: ("Región Sur", 1, 4) for v in values[:4]}, "Norte": ("Norte", 1, 1), " ": ("", 1, 1)}
    written = versions.with_labels(df, labels, ("region",))
    assert sorted((r["n"], r["region"]) for r in written.collect()) == [
        (0, "Región Sur"), (1, "Región Sur"), (2, "Región Sur"), (3, "Región Sur"), (4, "Norte"), (5, ""), (6, None)
    ]
    again = versions.label_table(written, ("region",))
    assert all(r["value"] == r["label"] for r in again.collect())


def test_files_list_the_kpis_their_columns_allow(spark, tmp_path: Path):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    save("column_dictionary", [("Cost", "numerical", ["Costo"], 2), ("Date", "date", None, 1), ("Lease", "categorical", [], 3)],
         "canonical_name string, data_type string, aliases array<string>, position int")
    save("source_headers", [(1, 0, "Costo"), (1, 1, "Date"), (2, 0, "Cost"), (2, 1, "Costo"), (3, 0, "Lease"), (4, 0, "???")],
         "file_id long, position int, raw_header string")
    save("source_files", [(1, "csv", 9), (2, "csv", 9), (3, "txt", 9), (4, "db", 9), (5, "json", 0)],
         "file_id long, file_type string, size_bytes long")
    rows = headers.list_file_kpis(spark, str(tmp_path)).collect()
    assert len(rows) == 25
    assert {(r["file_id"], r["kpi"]) for r in rows if r["available"]} == {
        (1, "ResumenEstadístico"), (1, "DistribuciónNumérica"), (1, "TendenciaTemporal")
    }
    usable = {(r["file_id"], r["kpi"]): r["usable_columns"] for r in rows}
    assert usable[1, "TendenciaTemporal"] == ["Date", "Cost"] and usable[2, "MatrizCorrelación"] == ["Cost"]
    assert usable[3, "ConteoPorCategoría"] == ["Lease"] and usable[5, "ResumenEstadístico"] == []
