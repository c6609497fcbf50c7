import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2
from tokenizers.models import Unigram

from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import run_corpus_sql, make_documents
from voltloom.llm import queries
from voltloom.llm.token_counts import (
    SPACE,
    PieceCounter,
    UnigramVocabulary,
    with_token_counts,
)

# A small alphabet and integer scores make ties between segmentations common.
SCORES = st.dictionaries(
    st.text(f"abé{SPACE}", min_size=1, max_size=4),
    st.integers(-4, -1).map(float),
    min_size=1,
)
TEXTS = st.text("aabbé 語?", max_size=40)


def sentencepiece_model(scores, byte_fallback):
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.trainer_spec.byte_fallback = byte_fallback
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=model.SentencePiece.BYTE)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


@settings(deadline=None, database=None, max_examples=500)
@given(SCORES, st.booleans(), st.lists(TEXTS, min_size=1, max_size=5))
def test_token_counts_match_sentencepiece(scores, byte_fallback, texts):
    counter = PieceCounter(UnigramVocabulary(scores, byte_fallback))
    model = sentencepiece_model(scores, byte_fallback)

    assert [counter.count(text) for text in texts] == [
        len(model.encode(text)) for text in texts
    ]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {SPACE: -1, "a": -1, "b": -1, "cd": -2, "abc": -3, "d": -1}

    assert PieceCounter(UnigramVocabulary(scores)).count("abcd") == len(
        [SPACE, "a", "b", "cd"]
    )


def test_counts_tokens_for_edge_case_rows(spark):
    scores = {f"{SPACE}ab": -1.0, "ab": -1.0, SPACE: -2.0}
    vocabulary = UnigramVocabulary(scores, byte_fallback=True)
    rows = [
        (None, "ab ab"),
        (1, None),
        (2, ""),
        (3, "語"),
        (3, "語"),
        (4, "ab" * 200_000),
    ]

    result_df = with_token_counts(make_documents(spark, rows), vocabulary)

    expected = [(None, 2), (1, 0), (2, 0), (3, 4), (3, 4), (4, 200_000)]
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == expected
    assert with_token_counts(make_documents(spark, []), vocabulary).isEmpty()


def test_token_counts_query_matches_reference_unigram_tokenizer(spark, data_root):
    data_dir = data_root / "sf0.01"
    vocabulary = UnigramVocabulary.from_sentencepiece(
        queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    special_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    model = Unigram(
        [*special_tokens, *vocabulary.scores.items()], unk_id=0, byte_fallback=True
    )
    texts = collect_sorted_rows(
        run_corpus_sql(data_dir, "SELECT doc_id, ' ' || text FROM documents")
    )

    assert_same_rows(
        queries.unigram_token_counts(spark, str(data_dir)),
        [
            (doc_id, len(model.tokenize(text.replace(" ", SPACE))))
            for doc_id, text in texts
        ],
    )
