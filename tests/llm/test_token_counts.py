"""Token counts against all segmentations of short words."""

import random

from ledgerlake.llm import token_counts as tokens
from ledgerlake.llm.words import WordTable


def best_of_all(word, scores, unknown):
    if not word:
        return 0, 0
    options = []
    for size in range(1, len(word) + 1):
        score = scores.get(word[:size], unknown if size == 1 else None)
        if score is not None:
            rest, fewer = best_of_all(word[size:], scores, unknown)
            options.append((score + rest, fewer - 1))
    return max(options)


def test_counts_equal_the_best_of_all_segmentations():
    rng = random.Random(6)
    piece = lambda most: bytes(rng.choices(b"abc", k=rng.randint(1, most)))
    for _ in range(20):
        scores = {piece(4): -rng.randint(1, 9) * tokens.SCORE_UNIT for _ in range(12)}
        unknown = min(scores.values()) - 10 * tokens.SCORE_UNIT
        words = [piece(9) for _ in range(60)]
        assert [*tokens.word_tokens(words, scores)] == [-best_of_all(w, scores, unknown)[1] for w in words]


def test_a_word_table_that_starts_anew_gives_the_same_results():
    lengths = lambda words: tokens.np.array([*map(len, words)], int)
    table = WordTable(lengths, most_bytes=10)
    for text in (b"a bb ccc a", b"dddd bb", b"", b"eeeee ffffff a a", b"a bb"):
        (words,), results = table.look_up([text])
        assert [*results[words]] == [len(w) for w in text.split()]


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (2, " \n", 6), (None, "the cat", 7), (3, "the\ncat", 8), (4, "日\U0001f642", 9), (5, "x" * 200_000, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    found = {r.row.n_tokens: (r.n_words, r.n_tokens) for r in tokens.count_tokens(docs, ["n_tokens"], tokens.default_vocabulary()).collect() if r.row.n_tokens > 5}
    assert found[6] == (0, 0) and found[7] == found[8] == (2, 2)
    assert found[9][0] == 1 and found[9][1] > 1 and found[10][1] > 1000
    assert tokens.count_tokens(docs.limit(0), ["doc_id"], tokens.default_vocabulary()).count() == 0
