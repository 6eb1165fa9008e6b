from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from cellframe.llm import token_store
from cellframe.llm.perfect_hash import PerfectHash
from cellframe.llm.token_store import TokenStore, write_token_store
from cellframe.llm.tokens import default_tokenizer_path
from tests.llm.corpus import documents, edge_case_texts, random_text


def write(docs_df, output_dir, end_id=2, **options):
    return write_token_store(
        docs_df,
        default_tokenizer_path(),
        end_id=end_id,
        output_dir=output_dir,
        **options,
    )


def fetch_tokens(store, keys_df):
    rows = store.read(keys_df).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {
        row.doc_id: (row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    }


@pytest.mark.parametrize("count", [0, 1, 2, 63, 100_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count, dtype=np.uint64) * np.uint64(2**40 + 1)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.words.nbytes * 8 <= 3.5 * count + 256


def test_round_trip_through_raw_files_and_index(
    spark, rng, plain_ids, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "KEYS_PER_BUCKET", 16)
    texts = edge_case_texts() + [
        random_text(rng, rng.randint(1, 80)) for _ in range(150)
    ]
    doc_ids = sorted(
        {-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), len(texts) - 2)}
    )
    docs_df = documents(spark, zip(doc_ids, texts))
    write(docs_df, tmp_path.as_uri(), shard_ids=500)

    expected_ids = [[*plain_ids(text), 2] for text in texts]
    shards = sorted((tmp_path / "shards").glob("*.bin"))
    stored_ids = np.frombuffer(b"".join(shard.read_bytes() for shard in shards), "<u2")
    assert len(shards) > 1 and np.array_equal(stored_ids, np.concatenate(expected_ids))

    store = TokenStore.open(spark, str(tmp_path))
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert fetch_tokens(store, docs_df) == dict(
        zip(doc_ids, zip(offsets, expected_ids))
    )
    assert store.locate(spark.range(5000).toDF("doc_id")).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write(docs_df, str(tmp_path))


def test_null_and_duplicate_keys_with_32_bit_token_ids(spark, plain_ids, tmp_path):
    docs_df = documents(spark, [(5, "twice"), (5, "twice"), (None, "first"), (9, None)])
    store = write(docs_df, str(tmp_path), end_id=70_000)
    first_ids, duplicate_ids = (
        [*plain_ids(text), 70_000] for text in ("first", "twice")
    )
    last_entry = len(first_ids) + 2 * len(duplicate_ids), [70_000]
    assert fetch_tokens(store, docs_df) == {
        None: (0, first_ids),
        5: (len(first_ids), duplicate_ids),
        9: last_entry,
    }


def test_empty_store_returns_no_rows(spark, tmp_path):
    store = write(documents(spark, []), str(tmp_path))
    assert fetch_tokens(store, spark.range(3).toDF("doc_id")) == {}
