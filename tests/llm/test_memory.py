"""Test operator memory usage on executors and worker cache cleanup between stages."""

import random
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from airward.llm import decontamination, jaccard, tokenizing
from airward.llm.tasks import make_text_udf
from airward.llm.token_files import get_tokenizer_path, write_tokens
from tests.helpers import settings, values
from tests.llm.corpora import make_corpus, generate_text

READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"

# Keep every 100th buffer alive to fragment the heap, leaving the freed 200 MB between live allocations.
MEMORY_FRAGMENTATION_SCRIPT = """
import mmap
from pathlib import Path
import pyarrow as pa
from airward.llm.tasks import returning_memory

def resident():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

pa.repeat(1, 1)
before = resident()
with returning_memory():
    live = [pa.repeat(1, 5000) for _ in range(5001)][::100]
print(resident() - before)
"""


def get_worker_cache_sizes(spark, cached_func):
    """Return the distinct cache sizes seen in a new stage, using enough tasks to reach every idle worker."""

    def get_cache_size(texts):
        return pa.repeat(cached_func.cache_info().currsize, len(texts))

    probe_df = spark.range(64, numPartitions=64)
    return set(
        values(
            probe_df,
            make_text_udf(spark, get_cache_size, "long")(col("id").cast("string")),
        )
    )


def test_tokenizer_cache_is_cleared_between_stages(spark, tmp_path):
    write_tokens(
        make_corpus(spark, ["a b", "c", "d e"]),
        str(tmp_path),
        get_tokenizer_path("byte_bpe_50k.json"),
        0,
    )
    assert get_worker_cache_sizes(spark, tokenizing.encoder_for) == {0}


def test_matcher_cache_is_cleared_between_stages(spark):
    benchmark_df = make_corpus(spark, ["a b"]).withColumnRenamed("doc_id", "item_id")
    assert values(
        decontamination.find_contamination(
            make_corpus(spark, ["a b c", "d"]), benchmark_df
        ),
        "n_hit",
    ) == [0, 2]
    assert get_worker_cache_sizes(spark, decontamination._compile_matcher) == {0}


def test_tasks_in_same_stage_reuse_cached_tokenizer(spark):
    path = Path(get_tokenizer_path("byte_bpe_50k.json"))

    def count_cache_hits(texts):
        tokenizing.encoder_for(path.read_text(encoding="utf-8"))
        return pa.repeat(tokenizing.encoder_for.cache_info().hits, len(texts))

    probe_df = spark.range(64, numPartitions=64)
    assert (
        max(
            values(
                probe_df,
                make_text_udf(spark, count_cache_hits, "long")(
                    col("id").cast("string")
                ),
            )
        )
        > 0
    )


def test_freed_memory_is_released_to_os():
    rss_growth_bytes = subprocess.check_output(
        [sys.executable, "-c", MEMORY_FRAGMENTATION_SCRIPT],
        cwd=Path(__file__).parents[2],
    )
    assert int(rss_growth_bytes) < 40 << 20


@pytest.mark.parametrize(
    ("join", "chosen", "expected"),
    [
        (jaccard.similarity_classes, {}, "128"),
        (jaccard.drop_near_duplicates, {}, "128"),
        (jaccard.drop_near_duplicates, {READER_BATCH_SIZE_KEY: "1000"}, "1000"),
    ],
)
def test_join_uses_small_reader_batch_size_unless_overridden(
    spark, monkeypatch, join, chosen, expected
):
    distinct_sets = jaccard._distinct_sets
    batch_sizes = []

    def record_batch_size(*args):
        batch_sizes.append(spark.conf.get(READER_BATCH_SIZE_KEY))
        return distinct_sets(*args)

    monkeypatch.setattr(jaccard, "_distinct_sets", record_batch_size)
    with settings(spark, chosen):
        assert values(
            join(make_corpus(spark, [generate_text(random.Random(1), 20)])), "doc_id"
        ) == [0]
        assert spark.conf.get(READER_BATCH_SIZE_KEY, None) == chosen.get(
            READER_BATCH_SIZE_KEY
        )
    assert batch_sizes == [expected]
