"""Passages, phrases and spellings over small invented texts, compared with plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest
from rowfreight.llm import collocations, decontamination, spelling

LOWER = {i: i + 32 for i in range(65, 91)}
# Names that the operators use inside, as columns of the user's table.
SCHEMA = "doc_id long, text string, lang string, id string, words string, word int, n string, key string, count int"
CLASH = ("mine", "mine", 7, "mine", "mine", 7)


def table(spark, rows):
    return spark.createDataFrame([(*r, *CLASH) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    words = ["alpha", "alphas", "Alpa", "beta", "éta", "Éta", "straße", "x", "12", "tie", "tied", "tide"]

    def prose(n):
        return "".join(pick.choice(words[: pick.randrange(3, 13)]) + pick.choice([" "] * 9 + [", ", ".\n", "\t", "-"]) for _ in range(n))

    texts = [None, "", " ", ".,;", "One", "a b", *(prose(pick.randrange(1, 120)) for _ in range(60)), prose(20_000), "é" * 5000]
    out = [(i, t, pick.choice(["en", "de", None])) for i, t in enumerate(texts)]
    return [*out, out[7], out[8], (None, texts[9], "en"), (3, texts[10], "en"), (None, None, None)]


def benchmark_items(rows):
    pick = random.Random(4)
    texts = [r[1] for r in rows if r[1] and len(r[1]) > 200]
    items = []
    for i in range(40):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", pick.choice(texts).translate(LOWER))
        at = pick.randrange(len(words))
        items.append((f"i{i}", "--".join(words[at : at + pick.choice([1, 2, 4, 9, 10, 25])]).upper()))
    other = "nothing like this is found in any of these texts at all today"
    return [*items, items[3], ("i5", other), ("none", None), ("none", ""), (None, items[0][1]), ("other", other)]


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 5000])
def test_benchmark_words_match_a_plain_search(spark, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    items, windows = benchmark_items(rows), defaultdict(set)
    for name, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(name)
    expected = []
    for doc_id, text, _ in rows:
        w, hit, names = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if (found := windows.get(tuple(w[i : i + size]))) is not None:
                    hit |= set(range(i, i + size))
                    names |= found
        expected.append((doc_id or -1, len(w), len(hit), sorted(names - {None})))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    out = decontamination.find_contamination(table(spark, rows), benchmark).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.n_hit, r["items"]) for r in out) == sorted(expected)


def test_no_benchmark_and_no_documents(spark, rows):
    benchmark = spark.createDataFrame(benchmark_items(rows), "item_id string, text string")
    clean = decontamination.find_contamination(table(spark, rows), benchmark.limit(0))
    assert clean.count() == len(rows) and clean.where("n_hit > 0 OR size(items) > 0").isEmpty()
    assert decontamination.find_contamination(table(spark, []), benchmark).isEmpty()


def strongest(rows, least, top):
    """Scores of all frequent phrases, counted one by one."""
    counts, total, out = defaultdict(Counter), Counter(), []
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        phrases = {p for p in f if len(p) > 1 and f[p] >= least}
        inner = {q for p in phrases if len(p) == 3 for q in (p[:2], p[1:]) if 100 * f[p] >= 50 * f[q]}
        scored = []
        for p in phrases - inner:
            score, k = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_match_a_plain_count(spark, rows, top):
    out = collocations.collocations(table(spark, rows), top=top).collect()
    assert sorted(map(tuple, out)) == strongest(rows, 10, top)


def test_small_tries_and_heavy_prefixes_count_alike(spark, rows, monkeypatch):
    """Tries that burst and spill all the time, with most prefixes dealt by the whole phrase."""
    for name, value in {"BURST": 4, "ROOM": 50, "WORDS_AT_ONCE": 100, "HEAVY": 1 << 20, "PARTITION_BYTES": 1000}.items():
        monkeypatch.setattr(collocations, name, value)
    out = collocations.collocations(table(spark, rows), least=3).collect()
    assert sorted(map(tuple, out)) == strongest(rows, 3, 2000)


def test_phrases_of_nothing(spark):
    assert collocations.collocations(table(spark, [])).isEmpty()
    assert collocations.collocations(table(spark, [(1, None, None), (2, "", "en")])).isEmpty()


def test_trie_keeps_every_count():
    import numpy as np

    pick = np.random.default_rng(2)
    phrases = pick.integers(0, 40, (3000, 2)) * (1 << 40)
    trie = collocations.PhraseTrie()
    for part in np.split(phrases, 10):
        trie.add(collocations.digest(part.T), part)
        trie.burst(collocations.digest, 2)
    taken = Counter()
    for counts in [*trie.take_largest(500), *trie.take_largest(-1)]:
        taken.update(counts)
    assert taken == Counter(p.tobytes() for p in phrases) and len(trie) == 0


def near_words(words):
    """For each word those that one inserted, deleted or replaced character makes of it."""
    letters, near = sorted({c for w in words for c in w}), {}
    for w in words:
        deleted = {w[:i] + w[i + 1 :] for i in range(len(w))}
        made = {w[:i] + c + w[i + cut :] for i in range(len(w) + 1) for c in letters for cut in (0, 1)}
        near[w] = ((deleted | made) & set(words)) - {w}
    return near


@pytest.mark.parametrize("group_letters", [spelling.GROUP_LETTERS, 20])
def test_variants_match_all_edits(spark, group_letters):
    pick = random.Random(3)
    stems = ["".join(pick.choice("abé") for _ in range(pick.randrange(1, 9))) for _ in range(300)]
    n = Counter({w: pick.choice([1, 2, 3, 4, 6, 12, 25, 60]) for w in [*stems, "a" * 3000, "a" * 3001, "session" + "x" * 9]})
    n.update({f"session{c}{d}xxxxxxx": 3 for c in "abcdef" for d in "uvwxyz"})
    runs = spark.createDataFrame([(w,) for w, k in n.items() for _ in range(k)] + [(None,), (None,), (None,)], "word string")
    words = {w: k for w, k in n.items() if k >= 3 and len(w) >= 2}
    expected = []
    near = near_words([w for w in words if len(w) < 100]) | {"a" * 3000: {"a" * 3001}, "a" * 3001: {"a" * 3000}}
    form = {}
    for w, others in near.items():
        best = min(others & set(words), key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    for w in near.keys() & words.keys():
        root = w
        while form[root]:
            root = form[root]
        expected.append((w, form[w], root, words[w], len(near[w] & set(words)), words.get(form[w])))
    out = spelling.spelling_variants(runs, least_letters=2, group_letters=group_letters).collect()
    assert sorted(map(str, map(tuple, out))) == sorted(map(str, expected))


def test_letter_runs_are_whole_and_lower_only_ascii(spark, rows):
    out = spelling.letter_runs(table(spark, rows)).collect()
    expected = [(i, w) for i, t, _ in rows for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(LOWER))]
    assert Counter(map(tuple, out)) == Counter(expected)
    assert spelling.spelling_variants(spelling.letter_runs(table(spark, []))).isEmpty()
