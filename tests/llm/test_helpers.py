"""Tests for tokenization, skew-resistant joins and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import arrow_udf, spark_partition_id, struct

from clickloom.llm.components import connected_components
from clickloom.llm.frames import with_struct_fields
from clickloom.llm.joins import salted_join, anti_join
from clickloom.llm.words import CHUNK_BYTES, Words, iter_chunks
from tests.llm.corpus import create_df, tokenize
from tests.support import physical_plan

TEXTS = st.lists(st.text("aAbÉ\0 \n\x0b,", max_size=40), max_size=6)


@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
@settings(deadline=None)
def test_words_and_hashes_match_reference_tokenizer(texts, arrow_type):
    words = Words.of(pa.array(["skipped", *texts], arrow_type)[1:])
    expected = [word for text in texts for word in tokenize(text)]
    assert [word.decode() for word in words.spellings().to_pylist()] == expected
    assert list(np.diff(words.bounds)) == [len(tokenize(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_chunking_does_not_split_texts():
    texts = ["a" * CHUNK_BYTES * 2, None, "b", "c" * CHUNK_BYTES, "d"]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts))]
    assert chunks == [texts[:1], ["", *texts[2:4]], ["d"]]


def test_filter_on_struct_field_evaluates_udf_once(spark):
    @arrow_udf("long")
    def identity(values: pa.Array) -> pa.Array:
        return values

    filtered_df = with_struct_fields(
        spark.range(3), struct(identity("id").alias("copy"))
    ).where("copy > 0")
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = session.range(30_000).selectExpr("id AS key", "2 * id AS doubled")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id").withColumn(
        "task", spark_partition_id()
    )
    result = joined_df.toArrow().to_pandas()
    assert sorted(result.id) == list(range(30_000))
    assert (result.doubled == 2 * result.key).all()
    assert result.task.value_counts().max() < 3_000


def test_anti_join_is_exact(spark):
    unmatched_df = anti_join(spark.range(20_000), spark.range(0, 20_000, 2), ["id"])
    assert sorted(unmatched_df.toArrow()["id"].to_pylist()) == list(range(1, 20_000, 2))


def test_connected_components_handles_chains_stars_self_loops_and_nulls(spark):
    chain = random.Random(0).sample(range(-5, 35), 40)
    star = [(200, node) for node in range(100, 130)]
    edges = [*zip(chain, chain[1:]), *star, *star, (500, 500), (600, None)]
    components = dict(
        connected_components(create_df(spark, edges, "a bigint, b bigint")).collect()
    )
    assert components == dict.fromkeys(range(-4, 35), -5) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )
