"""Test the pipeline on a synthetic corpus that gives each stage something to remove."""

import random
import re
from pathlib import Path

from pyspark.sql import functions as F
from tallyfold.llm.corpus import SCHEMAS, filter_documents_by_id
from tallyfold.llm.queries import deduplicated_lines
from tallyfold.session import conf_defaults
from tallyfold.workspace import materialize
from tests.llm.support import collect_sorted_by_id


def write_corpus(spark, output_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        df = spark.createDataFrame(tables.get(name, []), SCHEMAS[name])
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_filtering_out_few_documents_does_not_shuffle_text(spark, capsys):
    ids_df = spark.range(20_000).select(F.xxhash64("id").alias("doc_id"), "id")
    docs = materialize(ids_df.withColumn("text", F.lit("some text")))
    with conf_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        filtered_df = filter_documents_by_id(
            docs, materialize(ids_df.filter("id >= 10"))
        )
        filtered_df.explain()
        assert sorted(row["id"] for row in collect_sorted_by_id(filtered_df)) == list(
            range(10, 20_000)
        )
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
