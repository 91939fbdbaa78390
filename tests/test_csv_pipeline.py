import os
import tempfile

import pandas as pd
import pytest

from textwatch.operators.prepare import detect_text_label_columns
from textwatch.plans.pipeline import evaluate_pipeline, train_pipeline
from textwatch.sources.csv_files import read_csv

# Made-up CSV content for the tests.
F1 = 'label,text,d\nfake,"a ""b"", c\nd",2024-01-01\n\nreal,NA,2024-01-02\nreal,"",2024-01-03\nreal,"null",2024-01-03\nreal, ,2024-01-03\n'


def write(text):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "data.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_quoting_missing_tokens_and_types(spark):
    df = read_csv(spark, write(F1))
    rows = df.collect()
    assert [r["text"] for r in rows] == ['a "b", c\nd', None, None, None, " "]
    assert dict(df.dtypes)["d"] == "string"
    typed = read_csv(spark, write("a,b,c,d\n1,1.5,true,\n2,2,False,NA\n"))
    assert dict(typed.dtypes) == {"a": "bigint", "b": "double", "c": "boolean", "d": "double"}


def test_missing_file(spark):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, "/nonexistent/folder/data.csv")


def test_column_detection(spark):
    def cols(header_rows):
        return spark.createDataFrame(pd.DataFrame(header_rows))

    assert detect_text_label_columns(cols({"deceptive": ["1"], "hotel": ["a"], "text": ["x"]})) == ("text", "deceptive")
    assert detect_text_label_columns(cols({"Opinion": ["x"], "text": ["y"], "Target": ["1"], "label": ["0"]})) == ("Opinion", "Target")
    flag = cols({"id": [str(i) for i in range(6)], "flag": [str(i % 2) for i in range(6)], "body": ["long text " * (i + 1) for i in range(6)]})
    assert detect_text_label_columns(flag) == ("body", "flag")
    with pytest.raises(ValueError):
        detect_text_label_columns(cols({"id": [str(i) for i in range(6)], "body": ["w" * (i + 1) for i in range(6)]}))


def test_train_and_evaluate_from_a_csv_file(spark, small_dir, tmp_path):
    reviews = pd.read_parquet(os.path.join(small_dir, "reviews.parquet"))[["deceptive", "hotel", "text"]]
    path = write(reviews.to_csv(index=False))
    model = train_pipeline(spark, path, str(tmp_path / "model"))
    assert model.classes == [0, 1]
    report, cells = evaluate_pipeline(spark, path, str(tmp_path / "model"))
    rows = {r["class"]: r for r in report.collect()}
    assert rows["accuracy"]["support"] == sum(r["n"] for r in cells.collect())
    assert rows["accuracy"]["f1"] > 0.6


def test_records_longer_than_the_header_are_refused(spark, tmp_path):
    import pytest

    from textwatch.sources.csv_files import read_csv

    (tmp_path / "long.csv").write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises(ValueError, match="1 records"):
        read_csv(spark, str(tmp_path / "long.csv"))
    (tmp_path / "short.csv").write_text("a,b\n1,2\n3\n")
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "short.csv")).orderBy("a").collect()] == [(1, 2), (3, None)]
