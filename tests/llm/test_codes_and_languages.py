"""Vector codes, token alignment and language identification against brute force, on rows made up for the tests."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random

import numpy as np
import pytest

from storepulse.llm import alignment, languages
from storepulse.llm.alignment import aligned_tokens, with_link_counts
from storepulse.llm.languages import LanguageModels, Pieces, language_models, text_languages, word_scores
from storepulse.llm.part_codes import books_digest, part_codes, with_label_errors

VECTORS = "vec_id long, embedding array<float>, label int, code string, n long"
DOCS = "doc_id long, text string, lang string, pairs string, row string"


def vector_rows() -> list[tuple]:
    chance = np.random.default_rng(5)
    centres = chance.normal(size=(20, 8))
    near = centres[chance.integers(0, 20, 900)] + chance.normal(scale=0.1, size=(900, 8))
    grid = chance.integers(-2, 3, (300, 8)) / 64  # few distinct parts, many equal distances
    every = np.concatenate([near, grid, grid[:50]])
    return [(i * 7 % 2503, [float(x) for x in np.float32(v)], [1, 2, None][i % 3], "clash", 0) for i, v in enumerate(every)]


def test_vector_codes_match_brute_force(spark):
    rows = vector_rows()
    odd = [(-3, None, 1, "", 0), (-2, [1.0] * 7 + [math.nan], 1, "", 0), (-1, [1.0] * 7 + [None], None, "", 0), (-4, [math.inf] * 8, 1, "", 0)]
    coded, books = part_codes(spark.createDataFrame(rows + odd, VECTORS), parts=4, entries=10)
    got = {r["vec_id"]: (list(r["code"]), r["error"], r["label_error"]) for r in with_label_errors(coded).collect()}

    rows.sort(key=lambda r: r[0])
    units = np.floor(np.array([r[1] for r in rows]) * 256).astype(int).reshape(len(rows), 4, 2)
    want = units[:10].swapaxes(0, 1).copy()
    for step in range(3):
        distance = ((units[:, :, None] - want) ** 2).sum(axis=3)
        code = distance.argmin(axis=2)
        for part, entry in np.ndindex(4, 10) if step < 2 else ():
            held = code[:, part] == entry
            if held.any():
                want[part, entry] = units[held, part].sum(axis=0) // held.sum()
    error = distance.min(axis=2).sum(axis=1)
    by_label = collections.Counter()
    for row, e in zip(rows, error):
        by_label[row[2]] += int(e)
    assert (books == want).all()
    assert got == {r[0]: (c.tolist(), e, by_label[r[2]]) for r, c, e in zip(rows, code, error)}


def test_vector_codes_of_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(2, [0.5, 1.0], 1, "", 0), (2, [0.5, 1.0], 1, "", 0), (1, [-0.001, 0.0], 1, "", 0)], VECTORS)
    coded, books = part_codes(rows, parts=2)
    assert sorted((r["vec_id"], r["error"]) for r in coded.collect()) == [(1, 0), (2, 0), (2, 0)]
    assert books.shape == (2, 3, 1) and books[0, 0, 0] == -1
    coded, books = part_codes(rows.limit(0))
    assert with_label_errors(coded).collect() == [] and len(books_digest(books)) == 64
    with pytest.raises(ValueError, match="must stay below"):
        part_codes(spark.createDataFrame([(1, [1e30, 0.0], 1, "", 0)], VECTORS), parts=2)


@pytest.fixture(scope="module")
def tokenizer_files() -> tuple[bytes, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    return tuple(open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


ALIGNED = [
    "The river's stones, 1234567 of them, are naïve.",
    "The river's stones, 1234567 of them, are naïve.",
    "Überraschungen und Straßenbahnhaltestellen",
    "two  spaces\n\n\tand <|endoftext|> or <s> as plain text 👩‍🔬🏔️ 漢字かな",
    "x" * 3000 + " " + "=" * 500 + "antidisestablishmentarianism " * 200,
    "",
    None,
    "holds the start mark ▁ itself",
]


def brute_force_alignment(text: str | None, files: tuple[bytes, bytes], by_group: bool):
    """Ids, groups and links found by walking along both token lists."""
    import sentencepiece
    import tokenizers

    byte_level = tokenizers.Tokenizer.from_str(files[0].decode())
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    encoded = byte_level.encode(f" {text}", add_special_tokens=False) if text else None
    a = [(i, len(token)) for i, token in zip(encoded.ids, encoded.tokens)] if text else []  # one letter stands for one byte
    b = []
    for i in pieces.encode(text or ""):
        piece = pieces.id_to_piece(i)
        b.append((i, 1 if pieces.is_byte(i) else len(piece.replace("▁", " ").encode())))
    if sum(n for _, n in b) != len(f" {text}".encode()) or "▁" in text:
        return 0, 0, "", []
    ends = [list(itertools.accumulate(n for _, n in side)) for side in (a, b)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    group = [[sum(cut < end for cut in cuts) for end in side] for side in ends]
    starts = [[e - n for e, (_, n) in zip(side, tokens)] for side, tokens in zip(ends, (a, b))]
    links = []
    for i, j in itertools.product(range(len(a)), range(len(b))):
        if group[0][i] == group[1][j] and (by_group or max(starts[0][i], starts[1][j]) < min(ends[0][i], ends[1][j])):
            links.append((a[i][0], b[j][0]))
    names = [
        "|".join(",".join(str(t[0]) for t, h in zip(tokens, groups) if h == g) for tokens, groups in zip((a, b), group)) for g in range(len(cuts))
    ]
    return len(a), len(b), ";".join(names), links


@pytest.mark.parametrize("by_group", [False, True])
def test_alignment_matches_brute_force(spark, tokenizer_files, monkeypatch, by_group):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 20)
    rows = spark.createDataFrame([(i, text, "en", "clash", "clash") for i, text in enumerate(ALIGNED)], DOCS)
    aligned = aligned_tokens(rows, *tokenizer_files, by_group=by_group)
    got = {r["doc_id"]: r for r in with_link_counts(aligned).collect()}
    want = [brute_force_alignment(text, tokenizer_files, by_group) for text in ALIGNED]
    counts = collections.Counter(link for *_, links in want for link in links)
    best = collections.defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, (n_a, n_b, groups, links) in enumerate(want):
        assert (got[i]["n_a"], got[i]["n_b"], got[i]["groups"], got[i]["n_links"]) == (n_a, n_b, groups, len(links))
        assert got[i]["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert got[i]["count_sum"] == sum(counts[link] for link in links)
        assert got[i]["n_best"] == sum(counts[link] == best[link[1]] for link in links)
    assert want[0][3] and not want[5][3] and not want[7][3]


def test_products_in_blocks_equal_dense_ones(monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_ENTRIES", 7)
    tokens = alignment.Incidence(np.array([0, 3, 4, 9, 9, 12]), np.arange(12))
    owners = alignment.Incidence(np.arange(13), np.repeat([0, 1, 2, 3], [2, 5, 1, 4]))
    dense = np.zeros((5, 4), int)
    blocks = list(alignment.products(tokens, owners))
    for rows, columns, values in blocks:
        dense[rows, columns] = values
    assert len(blocks) > 1
    assert dense.tolist() == [[2, 1, 0, 0], [0, 1, 0, 0], [0, 3, 1, 1], [0] * 4, [0, 0, 0, 3]]


def test_word_probability_sums_all_cuts():
    vocabulary = Pieces(["▁", "▁a", "▁ab", "a", "b", "ab", "ba", "bab", "NOT", "1"])
    chance = np.random.default_rng(2).random((vocabulary.none + 1, 2)) / 10
    chance[-1] = 0

    def total(text: str, language: int) -> float:
        if not text:
            return 1.0
        found = 0.0
        for size in range(1, len(text) + 1):
            number = vocabulary.index.get_indexer([hashed(text[:size])])[0]
            number = number if number >= 0 else vocabulary.unknown if size == 1 else vocabulary.none
            found += chance[number, language] * total(text[size:], language)
        return found

    def hashed(text: str) -> int:
        value = 0
        for letter in text:
            value = (value * int(languages.HASH_FACTOR) + ord(letter)) % 2**64
        return value

    words = ["ab", "babab", "aé", "b", "ababbaab"]
    got = word_scores(words, vocabulary, chance)
    assert got == pytest.approx(np.log([[total("▁" + word, i) for i in (0, 1)] for word in words]))


def made_up_language(letters: str, chance: random.Random) -> str:
    return " ".join("".join(chance.choices(letters, k=chance.randint(1, 9))) for _ in range(chance.randint(3, 40)))


def test_languages_of_held_out_texts(spark):
    chance = random.Random(8)
    kinds = {"aa": "aeilnorst", "bb": "aeikmnuvy", "": "bcdfghjkl"}
    rows = [(i, made_up_language(kinds[lang], chance), lang, "", "") for i, lang in enumerate(list(kinds) * 60)]
    names = [*"abcdefghijklmnopqrstuvwxyz", "▁", "▁a", "er", "st", "in", "▁n", "ka", "my"]
    odd = [(900, None, "aa", "", ""), (901, "123 -- !", "bb", "", ""), (902, "tear", None, "", ""), (903, "ylkäääkkyvuumy " * 9000, None, "", "")]
    long = [(904, "strolentia" * 5000, None, "", "")]
    models = language_models(spark.createDataFrame(rows[:120] + odd, DOCS), names)
    assert models.names == ["", "aa", "bb"] and models.pieces.sum(axis=0) == pytest.approx(1)
    found = text_languages(spark.createDataFrame(rows[120:] + odd + long, DOCS), models, names)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found.collect()}
    assert sum(got[i][0] == lang for i, _, lang, *_ in rows[120:]) >= 58
    assert got[900] == got[901] == ("und", 0.0)
    assert (got[903][0], got[904][0]) == ("bb", "aa")
    assert all(0 <= score <= 1 for _, score in got.values())


def test_languages_without_training_texts(spark):
    empty = spark.createDataFrame([], DOCS)
    models = language_models(empty, ["a"])
    assert isinstance(models, LanguageModels) and models.names == []
    rows = spark.createDataFrame([(1, "a text", None, "", "")], DOCS)
    assert [tuple(r) for r in text_languages(rows, models, ["a"]).collect()] == [(1, "und", 0.0)]
    assert text_languages(empty, models, ["a"]).collect() == []
