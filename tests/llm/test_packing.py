import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from cellframe.llm import packing
from cellframe.llm.columns import select_doc_texts
from cellframe.llm.tokens import default_tokenizer_path
from tests.llm.corpus import documents, edge_case_texts, random_text, words


def pack(docs_df, **options):
    return packing.pack_documents(
        docs_df, default_tokenizer_path(), end_id=0, **options
    )


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def assert_contiguous(pieces, window):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window
    return sequence_lengths


def test_packs_every_token_exactly_once(spark, rng, plain_ids):
    texts = edge_case_texts() + [
        random_text(rng, rng.randint(1, 300)) for _ in range(200)
    ]
    pieces = pack(
        documents(spark, enumerate(texts)), window=256, shard_bytes=2**16
    ).collect()
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and len(piece.ids) == 4 * piece.length
        )
        tokens_by_doc[piece.doc_id] += decode_token_ids(piece.ids)
    assert tokens_by_doc == {
        doc_id: [*plain_ids(text), 0] for doc_id, text in enumerate(texts)
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    sequence_lengths = assert_contiguous(pieces, 256)
    assert sequence_lengths.total() > 0.99 * 256 * len(sequence_lengths)


def test_groups_documents_by_topic_regardless_of_partitioning(spark, rng):
    topics = [words(rng, 30) for _ in range(8)]
    docs_df = documents(
        spark, [(n, " ".join(rng.choices(topics[n % 8], k=12))) for n in range(400)]
    )
    pieces_df = pack(docs_df, window=128)
    sequences = packing.assemble_sequences(pieces_df).collect()
    is_single_topic = [
        len({doc_id % 8 for doc_id in sequence.doc_ids}) == 1 for sequence in sequences
    ]
    assert np.mean(is_single_topic) > 0.9
    assert sum(len(sequence.ids) != 4 * 128 for sequence in sequences) <= 1
    assert sorted(pack(docs_df.repartition(7), window=128).collect()) == sorted(
        pieces_df.collect()
    )


def test_bm25_scores_use_corpus_wide_statistics(spark, rng):
    vocabulary = words(rng, 150)
    zipf_weights = 1 / np.arange(1, 151)
    corpus = [
        vocabulary,
        *(rng.choices(vocabulary, zipf_weights, k=1 + n % 30) for n in range(99)),
    ]
    texts = [" ".join(doc) for doc in corpus]
    statistics = packing.compute_corpus_statistics(
        select_doc_texts(documents(spark, enumerate(texts)))
    )
    index = packing.Bm25Index(pa.array(texts[:70]), statistics)
    mean_length = np.mean([len(doc) for doc in corpus])

    def bm25_term_score(word, doc):
        doc_freq = sum(word in other for other in corpus)
        idf = math.log(1 + (len(corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
        saturation = 1.2 * (0.25 + 0.75 * len(doc) / mean_length)
        return idf * doc.count(word) * 2.2 / (doc.count(word) + saturation)

    expected = [
        sum(bm25_term_score(word, doc) for word in set(corpus[0]))
        for doc in corpus[1:70]
    ]
    np.testing.assert_allclose(
        index.scores(0)[1:], expected, rtol=np.finfo("f4").resolution
    )


def test_distributes_duplicate_texts_across_shards(spark, rng):
    text = random_text(rng, 60)
    pieces = pack(
        documents(spark, [(n, text) for n in range(600)]), shard_bytes=2**16
    ).collect()
    docs_per_shard = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.start == 0
    )
    assert docs_per_shard.total() == 600 and max(docs_per_shard.values()) < 120


def test_packs_duplicate_rows_and_null_ids(spark):
    rows = [(1, "same text")] * 100 + [(None, "no id"), (None, None)]
    pieces = pack(documents(spark, rows), window=8, shard_bytes=2**11).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == {
        1: 100,
        None: 2,
    }
    assert_contiguous(pieces, 8)


def test_empty_input(spark):
    assert pack(documents(spark, [])).collect() == []
