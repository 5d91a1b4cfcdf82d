"""Test memory retention in executors and their Python workers after a task completes."""

import random
import weakref

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tests.llm.corpora import make_empty_corpus, random_text
from tests.llm.test_token_store import make_batch
from windrow.llm.corpus import select_texts
from windrow.llm.kernels import memory, tokens
from windrow.llm.queries import word_encoding

VECTORED_IO_KEY = "parquet.hadoop.vectored.io.enabled"


def native_buffer_bytes(spark):
    pool = getattr(spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$")
    return getattr(pool, "MODULE$").getMetricValue(None)


def test_releases_memory_per_batch_and_after_tokenizer_is_freed(monkeypatch):
    live_caches, live_counts = weakref.WeakSet(), []

    class TrackedChunkCache(tokens._ChunkMemory):
        def __init__(self, encoding):
            super().__init__(encoding)
            live_caches.add(self)

    monkeypatch.setattr(tokens, "_ChunkMemory", TrackedChunkCache)
    monkeypatch.setattr(
        memory, "release_memory", lambda: live_counts.append(len(live_caches))
    )
    batches = [make_batch([random_text(n, 50)]) for n in range(2)]
    output_batches = list(tokens.cut_pieces(word_encoding(), 4_096, batches))
    assert [batch.num_rows for batch in output_batches] == [1, 1]
    assert live_counts == [1, 1, 0]


def test_reading_texts_does_not_retain_off_heap_copy(spark, tmp_path):
    texts = [random.Random(n).randbytes(512).hex() for n in range(48 << 10)]
    pq.write_table(
        pa.table(make_batch(texts)), tmp_path / "texts.parquet", compression="none"
    )
    documents = spark.newSession().read.parquet(str(tmp_path))
    baseline_bytes = native_buffer_bytes(spark)
    assert (
        select_texts(documents).agg(F.sum(octet_length("text"))).first()[0] == 48 << 20
    )
    assert native_buffer_bytes(spark) - baseline_bytes < 8 << 20


@pytest.mark.parametrize("name", [VECTORED_IO_KEY, f"spark.hadoop.{VECTORED_IO_KEY}"])
def test_preserves_explicit_vectored_io_setting(spark, name):
    session = spark.newSession()
    session.conf.set(name, "true")
    select_texts(make_empty_corpus(session))
    assert session.conf.get(VECTORED_IO_KEY, "true") == "true"
