"""Document operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import collections
import datetime
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import byte_pairs, language_model, packing
from storepulse.llm.language_model import text_scores
from storepulse.llm.near_copies import near_copies
from storepulse.llm.packing import best_fit, packed
from storepulse.llm.pseudonyms import disguised, permuted, with_pseudonyms
from storepulse.llm.queries import packed_documents
from storepulse.llm.repeated_lines import without_repeated_lines
from storepulse.llm.toxicity import toxicity_scores, train, without_toxic

SCHEMA = "doc_id long, text string, lang string, source string, n_shingles string"
WORDS = ["river", "stone", "Über", "cloud", "é", "lamp", "table", "x1", "north", "paper", "glass", "seven", "moss", "iron"]


def words_of(text: str | None) -> list[bytes]:
    lowered = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    return re.findall(rb"[^\x20\x09-\x0D]+", lowered)


def made_up_texts() -> list[str | None]:
    """Prose, copies of it with a few words changed, and odd cases; all invented."""
    chance = random.Random(3)
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE ", "two words", "two words"]
    for _ in range(12):
        base = chance.choices(WORDS, k=chance.randint(30, 90))
        base = [w + str(chance.randint(0, 40)) for w in base]
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(changes):
                copy[chance.randrange(len(copy))] = "changed" + str(chance.random())
            texts.append(" ".join(copy).upper() if changes == 1 else "\n".join(copy))
    texts.append("again and again " * 20000)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "en", f"s{i % 3}" if i % 5 else None, "clash") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_copies_match_brute_force(docs):
    for width in (2, 5):
        sets = {}
        for row in docs.collect():
            words = words_of(row["text"])
            size = min(width, len(words))
            sets[row["doc_id"]] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
        parent = {i: i for i in sets}

        def top(i):
            return i if parent[i] == i else top(parent[i])

        for a, b in itertools.combinations(sorted(sets), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                a, b = top(a), top(b)
                parent[max(a, b)] = min(a, b)
        got = {r["doc_id"]: tuple(r)[1:4] for r in near_copies(docs, width).collect()}
        assert got == {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def test_near_copies_of_odd_rows(spark):
    rows = [(None, "a b c", "", "", ""), (4, "a b c", "", "", ""), (4, "a b c", "", "", ""), (5, None, "", "", "")]
    got = sorted(map(tuple, near_copies(spark.createDataFrame(rows, SCHEMA), 2).drop("mark").collect()), key=str)
    assert got == sorted([(None, 2, None, True), (4, 2, 4, True), (4, 2, 4, True), (5, 0, 5, True)], key=str)


def test_tree_encoding_equals_encoding_in_one_go(monkeypatch):
    monkeypatch.setattr(byte_pairs, "LEAF_CHARS", 5)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        pairs = byte_pairs.BytePairs(file.read())
    chance = random.Random(1)
    parts = ["a", "the", "'", "re", "'s", "  ", "\n", " ", "1", "23", "é", "!?", "漢字", " ", "\x1c", "😀"]
    for _ in range(500):
        text = "".join(chance.choices(parts, k=chance.randrange(60)))
        ids = pairs.encode(text)
        assert ids.tolist() == pairs.leaf.encode_ordinary(text)
        assert pairs.decode(ids).decode() == text


@pytest.mark.parametrize("frequent", [1 << 19, 5])
def test_base_scores_match_exact_counts(docs, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    tokens = {r["doc_id"]: [*words_of(r["text"]), None] for r in docs.collect()}
    counts = collections.Counter(w for i, words in tokens.items() if i % 2 for w in words)
    total = sum(counts.values())
    for row in text_scores(docs, F.col("doc_id") % 2 == 1).collect():
        words = tokens[row["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0 and row["held_out"] == (row["doc_id"] % 2 == 0)


def test_filter_returns_counts_of_the_right_size(spark):
    import pyarrow as pa

    texts = spark.createDataFrame([(" ".join(["often"] * 64 + ["thrice"] * 3 + ["once"]),)], "text string")
    segments = language_model.loaded(*language_model.ngram_filter(texts, 69, np.zeros(0, np.uint64)), 0, 0)
    _, words, _ = next(language_model._ended(pa.array(["often thrice once never"])))
    often, thrice, once, never, _ = language_model.stored_counts(segments, language_model._addresses(words, words, 0))
    assert 64 <= often < 128 and 2 <= thrice < 4 and once == 1 and never == 0


def test_filter_is_probed_once_for_each_rare_word(spark, monkeypatch):
    import pyarrow as pa

    texts = spark.createDataFrame([("often " * 64 + "thrice thrice thrice",)], "text string")
    _, words, _ = next(language_model._ended(pa.array(["often thrice often never thrice"])))
    frequent, times = words[:1], np.array([64])
    segments = language_model.loaded(*language_model.ngram_filter(texts, 68, frequent), 0, 0)
    probed, bits = [], language_model._bits
    monkeypatch.setattr(language_model, "_bits", lambda keys, level, mask: probed.append((level, len(keys))) or bits(keys, level, mask))
    place, known = language_model._among(frequent, words)
    counts = language_model.single_counts(segments, words, times, place, known)
    assert counts.tolist() == [95.5, 2.5, 95.5, 0, 2.5, 1] and known.tolist() == [True, False, True, False, False, False]
    assert probed[0] == (1, 3)  # thrice, never and the end


def test_scores_of_odd_rows(spark):
    rows = [(None, "a b"), (4, "a b"), (4, "a b"), (4, None), (5, None), (5, ""), (6, " \n")]
    got = text_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 6).collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["held_out"]) for r in got) == [
        ("4", 1, False), ("4", 3, False), ("4", 3, False), ("5", 1, False), ("5", 1, False), ("6", 1, True), ("None", 3, True)
    ]
    assert {r["train_tokens"] for r in got} == {9} and len({r["score"] for r in got if r["n_tokens"] == 3}) == 1


@pytest.mark.parametrize(("frequent", "broadcast"), [(1 << 19, 1 << 27), (1 << 19, 3000), (5, 3000), (0, 1)])
def test_scores_equal_a_model_of_exact_counts(docs, monkeypatch, frequent, broadcast):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(language_model, "BROADCAST_BYTES", broadcast)
    monkeypatch.setattr(language_model, "TOKENS_PER_SEGMENT", 5000)
    monkeypatch.setattr(language_model, "BITS_PER_ENTRY", 256)  # so wide that no n-gram is found by chance
    tokens = {r["doc_id"]: [None, *words_of(r["text"]), None] for r in docs.collect()}
    single, pair = collections.Counter(), collections.Counter()
    for i, words in tokens.items():
        if i % 2:
            single.update(words[1:])
            pair.update(zip(words, words[1:]))
    total = sum(single.values()) + 0.1 * (len(single) + 1)

    def middle(n: int) -> float:
        return n if n < 2 else 0.75 * 2 ** n.bit_length() - 0.5

    for row in text_scores(docs, F.col("doc_id") % 2 == 1).collect():
        words = tokens[row["doc_id"]]
        want = 0.0
        for before, word in zip(words, words[1:]):
            both = min(middle(pair[before, word]), middle(single[word]))
            want += math.log10((both + 4 * (middle(single[word]) + 0.1) / total) / (middle(single[before]) + 4))
        assert row["score"] == pytest.approx(want)


def test_repeated_lines_stay_in_the_first_document_only(spark):
    lines = "Call us on 555 today for more\n"
    rows = [
        (3, lines.replace("555", "77") + "a line of its own", "", "", ""),
        (1, lines + "yes no", "", "", ""),
        (2, "yes no\nthe report of Smith was read in full to all members present\n\nlast words here", "", "", ""),
        (4, "the report of Jones was read in full to all members present", "", "", ""),
        (5, None, "", "", ""),
        (6, "", "", "", ""),
        (None, lines, "", "", ""),
    ]
    got = {r["doc_id"]: r["text"] for r in without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {3: "a line of its own", 1: rows[1][1], 2: rows[2][1], 4: "", 5: None, 6: "", None: lines}


def test_all_families_of_a_leaf_are_found(spark):
    """Made-up boilerplate of one length and with the same first words, each line with another word changed."""
    chance = random.Random(8)
    start, lines = ["please", "note", "that"], []
    for family in range(4):
        base = [f"f{chr(97 + family)}{chr(97 + i)}" for i in range(17)]
        for _ in range(5 + family):
            changed = list(base)
            changed[chance.randrange(17)] = "".join(chance.choices("xyz", k=9))
            lines.append((family, start + changed))
    lines += [(None, start + ["".join(chance.choices("pqrst", k=8)) for _ in range(17)]) for _ in range(30)]
    chance.shuffle(lines)
    texts = [("\t" if i % 2 else " ").join(words) for i, (_, words) in enumerate(lines)]
    rows = spark.createDataFrame([(i, text, "", "", "") for i, text in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in without_repeated_lines(rows).collect()}
    for i, (_, words) in enumerate(lines):
        repeated = any(sum(a != b for a, b in zip(words, other)) <= 3 for _, other in lines[:i])
        assert got[i] == ("" if repeated else texts[i])


def test_rows_of_numbers_repeat_only_with_equal_values(spark):
    texts = ["12 40 7\n| 1 | 20 |\n1 2 3 4 5 6 7 8 9\nPage 3 of the 2020 report", "93 5 61\n| 4 | 31 |\n1 2 3 4 5 6 7 8 10\n12 40 7\nPage 4 of the 2021 report"]
    rows = spark.createDataFrame([(i, text, "", "", "") for i, text in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in without_repeated_lines(rows).collect()}
    assert got == {0: texts[0], 1: "93 5 61\n| 4 | 31 |\n1 2 3 4 5 6 7 8 10"}


def test_near_copies_go_to_different_sequences(spark, tmp_path):
    base = [f"word{i}" for i in range(100)]
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 100, 10)]
    rows = spark.createDataFrame([(i, text, "en", "s", "") for i, text in enumerate(texts)], SCHEMA)
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    assert len({r["sequence_id"] for r in packed_documents(spark, str(tmp_path)).collect()}) == len(texts)


def test_parts_of_long_documents_are_spread_over_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 4)
    rows = packed(spark.createDataFrame([(1, "word " * 400, "en", "s", "")], SCHEMA), capacity=10).collect()
    assert len(rows) == 41 and len({r["sequence_id"] >> 32 for r in rows}) > 4


def test_best_fit_respects_room_and_conflicts(docs):
    chance = random.Random(5)
    sizes = sorted((chance.randint(1, 100) for _ in range(400)), reverse=True)
    sources, clusters = chance.choices("aaab", k=400), chance.choices(range(150), k=400)
    chosen = best_fit(sizes, sources, clusters, 100)
    held = collections.defaultdict(list)
    for sequence, size, cluster in zip(chosen, sizes, clusters):
        held[sequence].append((size, cluster))
    for rows in held.values():
        assert sum(s for s, _ in rows) <= 100 and len({c for _, c in rows}) == len(rows)
    assert sum(sizes) / 100 / len(held) > 0.85

    rows = packed(docs, capacity=50).collect()
    tokens = collections.Counter()
    for row in rows:
        tokens[row["doc_id"]] += row["n_tokens"]
    assert tokens == {r["doc_id"]: len((r["text"] or "").split()) + 1 for r in docs.collect()}


def test_pseudonyms_keep_format_and_links(spark):
    # All numbers, addresses and keys here are made up.
    text = "card 4539578763621486, mail jo.doe@example.org on 2024-02-29 from 10.1.2.3, not 2024-02-30 nor 4539578763621487"
    out = disguised(text, b"key")
    card, mail, day, host = re.match(r"card (\d{16}), mail (\S+) on (\d{4}-\d\d-\d\d) from ([\d.]+), not 2024-02-30 nor 4539578763621487$", out).groups()
    digits = [int(c) for c in reversed(card)]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert card not in text and mail not in text and day not in text and host not in text
    assert disguised("mail JO.doe@example.org", b"key") == f"mail {mail}" != disguised("mail jo.doe@example.org", b"other")
    for size in (2, 3, 10, 1000):
        assert sorted(permuted(i, size, b"k") for i in range(size)) == list(range(size))
    rows = [(1, text, "en", "s", "x"), (2, None, None, None, None), (2, "", None, None, None)]
    got = with_pseudonyms(spark.createDataFrame(rows, SCHEMA), b"key").collect()
    assert [tuple(r) for r in got] == [(1, out, "en", "s", "x"), *rows[1:]]


def test_pseudonyms_link_spellings_of_a_number():
    # All numbers and dates here are made up.
    def digits(text: str) -> str:
        return re.sub(r"\D", "", disguised(text, b"key"))

    for spellings in (["+49 30 1234567", "+49301234567", "+49-30-123-4567"], ["+1 (212) 555-0123", "+12125550123"], ["(212) 555-0123", "212.555.0123", "2125550123"]):
        found = {digits(s) for s in spellings}
        assert len(found) == 1 and found != {re.sub(r"\D", "", spellings[0])}
    assert digits("+49 30 1234567").startswith("49") and digits("+3531234567").startswith("353")
    assert disguised("order 1234567890", b"key") == "order 1234567890"


def test_pseudonyms_permute_dates_of_each_order():
    days = [datetime.date(2024, 1, 1) + datetime.timedelta(i) for i in range(366)]
    late = [d for d in days if d.day > 12]
    for order, dates in (("%Y-%m-%d", days), ("%d.%m.%Y", days), ("%m/%d/%Y", late), ("%d/%m/%Y", days)):
        out = [disguised(d.strftime(order), b"key") for d in dates]
        assert len(set(out)) == len(dates) and all(datetime.datetime.strptime(o, order) for o in out)
        assert sum(o == d.strftime(order) for o, d in zip(out, dates)) < 3
    assert disguised("13/13/2024 and 00.01.2024", b"key") == "13/13/2024 and 00.01.2024"


def test_toxicity_is_learned_from_labels(spark):
    chance = random.Random(2)
    rows = [(i, " ".join(chance.choices(WORDS, k=40) + (["blorgface", "zonkhead"] if i % 4 == 0 else [])), "", "", "") for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None, "", "", ""), (1001, "", "", "", "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (7777, 0)], "doc_id long, toxic int")
    model = train(docs, labels)
    got = {r["doc_id"]: r for r in toxicity_scores(docs, model).collect()}
    assert np.mean([got[i]["predicted"] == (i % 4 == 0) for i in range(200, 400)]) > 0.97
    assert 0 <= got[1000]["score"] == got[1001]["score"] <= 1
    assert without_toxic(docs, model).columns == docs.columns
    assert toxicity_scores(docs, train(docs, labels.limit(0))).count() == docs.count()


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (near_copies(none), packed(none), without_repeated_lines(none), with_pseudonyms(none, b"k"), text_scores(none, F.lit(True))):
        assert result.collect() == []
