"""Best-fit packing, conversation repair and phrase mining against plain versions, on rows made up for the tests."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from hammerprice.llm import collocations, conversations, genetic_packing


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


DOCS = [(1, "Hello, World! it's 42 times", 7), (2, None, 7), (3, "", 7), (3, "", 7), (None, "a b", 7), (5, "x" * 60_000, 7),
        (7, "word " * 5_000, 7), (8, "word " * 2_047, 7), *((i, "some more words " * (i % 90), 7) for i in range(10, 300))]


def test_sequences_hold_every_token_once(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, Sequence_id int")
    pieces = genetic_packing.token_pieces(docs, tokenizer())
    rows = genetic_packing.pack(pieces, block=100).collect()
    plain = Tokenizer.from_file(tokenizer())
    for doc_id, text, _ in DOCS:
        copies = sum(d == doc_id for d, _, _ in DOCS)
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: (r.piece, r.start))
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == (plain.encode(text or "", add_special_tokens=False).ids + [0]) * copies
        assert all(r.start == 2048 * r.piece and r.length == len(r.ids) // 4 for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert len(sequences) <= sum(r.length for r in rows) / 2048 + 5
    assert genetic_packing.pack(pieces.filter("false")).count() == 0


def test_packing_evolves_towards_its_bound():
    random = np.random.default_rng(2)
    sizes = np.sort(random.integers(250, 500, 300))[::-1]
    bins = genetic_packing.Bins(sizes, 1000)
    first, later = bins.evolve([], 1, 0), bins.evolve([], 1, 60)
    assert bins.filled(later).max() <= 1000 and len(later) == 300
    assert bins.fewest <= later.max() + 1 < first.max() + 1
    for sizes, fewest in (([6, 6, 6], 3), ([6, 6, 5, 5, 5, 4, 4, 4, 3, 3, 3, 2], 5), ([9, 2, 2], 2), ([1], 1), ([7, 5, 3, 3, 2], 2)):
        assert genetic_packing.Bins(np.array(sizes), 10).fewest == fewest


def plain_repair(turns):
    """The cheapest repair found by keeping the least (cost, audit) for every last speaker, turn by turn."""
    names = {"u": "user", "a": "assistant"}

    def follower(last):
        return "a" if last == "u" else "u"

    def with_inserted(best):
        for _ in range(3):
            for last, (cost, audit, said) in list(best.items()):
                new = cost + 2, audit + "I", said + [(names[follower(last)], "")]
                best[follower(last)] = min(best.get(follower(last), new), new, key=lambda v: v[:2])
        return best

    best, seen, faults = with_inserted({"": (0, "", [])}), set(), []
    for role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        after = {}
        for last, (cost, audit, kept) in best.items():
            options = [(last, (cost + 3, audit + "D", kept))]
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                if role[:1] == follower(last) or (role[:1] == "s" and last == ""):
                    options.append((role[:1], (cost, audit + "K", kept + [(role, text)])))
                options.append((follower(last), (cost + 2, audit + "R", kept + [(names[follower(last)], text)])))
            for speaker, option in options:
                after[speaker] = min(after.get(speaker, option), option, key=lambda v: v[:2])
        best = with_inserted(after)
    cost, audit, kept = min((best[last] for last in ("", "a") if last in best), key=lambda v: v[:2])
    return faults, cost, audit, kept


def made_up_conversations():
    """Chat turns invented for the test, with every kind of fault."""
    random = np.random.default_rng(5)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", ""], ["Yes.", "No!", "so", "", " \t", "Why? ", "a.", "b."]
    return {i: [(str(random.choice(roles)), str(random.choice(texts))) for _ in range(random.integers(1, 12))] for i in range(300)}


def test_repairs_are_the_cheapest(spark):
    made = made_up_conversations()
    rows = [(i, 3 * at, role, text, "x") for i, turns in made.items() for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, place string")
    report = {r.conv_id: r for r in conversations.repair_report(turns).collect()}
    repaired = {}
    for r in sorted(conversations.repaired_turns(turns).collect(), key=lambda r: (r.conv_id, r.place)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert report.keys() == made.keys()
    for i, said in made.items():
        faults, cost, audit, kept = plain_repair(said)
        own = report[i]
        assert (own.cost, own.audit, repaired.get(i, [])) == (cost, audit, kept)
        assert (own.blank, own.duplicate, own.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert own.gaps == 2 * (len(said) - 1)
        assert own.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()


def test_odd_conversations(spark):
    # Invented turns: without numbers, ids, roles or texts, and two with the same number.
    rows = [(1, None, "user", "Hi."), (1, None, "assistant", "Hello."), (None, 4, None, None), (None, 4, "user", "Hi."),
            (2, 7, "user", "Hi."), (2, 7, "assistant", "Hello."), (2, 9, "user", "x" * 100_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversations.repair_report(turns).collect()}
    assert (found[1].gaps, found[1].audit, found[1].cost) == (0, "IKKI", 4)
    assert (found[None].blank, found[None].audit, found[None].cost) == (1, "DKI", 5)
    assert found[2].gaps == 1 and found[2].truncated == 1
    assert conversations.repair_report(turns.filter("false")).count() == 0
    assert conversations.repaired_turns(turns.filter("false")).count() == 0


def test_long_conversations_are_searched_to_the_end():
    codes = bytes([conversations.USER, conversations.ASSISTANT] * 50_000)
    assert conversations.cheapest_edits(codes) == (0, "K" * 100_000)


def plain_collocations(rows, least, most):
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        longer = {}
        for p, a in frequent.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer.get(part, 0), a)
        ranked = []
        for p, a in frequent.items():
            if 100 * longer.get(p, 0) < 50 * a:
                value, k = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-value, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, totals[lang], -v) for i, (v, a, p, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(found)


def test_phrases_match_plain_counts(spark):
    random = np.random.default_rng(6)
    words = ["New", "york", "é", "the", "of", "x\x1cy", " ", *(f"w{i}" for i in range(30))]
    signs = [" ", " ", " ", "\t", "  ", ". ", ",", "\r\n"]
    rows = [(str(random.choice(["en", "de"])), "".join(words[min(int(random.exponential(5)), 36)] + str(random.choice(signs)) for _ in range(n)), 1)
            for n in random.integers(0, 120, 300)]
    rows += [(None, "so it goes " * 30, 1), (None, None, 1), ("fr", "", 1), ("en", "z" * 100_000, 1)] + rows[:20]
    docs = spark.createDataFrame(rows, "lang string, text string, Rank int")
    want = plain_collocations([r[:2] for r in rows], 10, 50)
    assert sorted(map(tuple, collocations.collocations(docs, most=50).collect())) == want
    small = collocations.collocations(docs, most=50, hash_bits=17, most_in_trie=40, most_in_vocabulary=7)
    assert sorted(map(tuple, small.collect())) == want
    assert collocations.collocations(docs.filter("false")).count() == 0
    assert collocations.collocations(docs.filter("text = ''")).count() == 0


def test_tries_lead_to_their_phrases_only():
    random = np.random.default_rng(7)
    phrases = np.unique(np.minimum(random.exponential(300, (20_000, 3)).astype(np.int32) + 1, 5_000), axis=0)
    trie = collocations.PhraseTrie(phrases)
    text = np.minimum(random.exponential(300, 100_000).astype(np.int32), 6_000)
    states = trie.accepting(text)
    known = set(map(tuple, phrases.tolist()))
    assert [s >= 0 for s in states] == [tuple(text[i:i + 3].tolist()) in known for i in range(len(text) - 2)]
    at = np.flatnonzero(states >= 0)
    assert (trie.phrases(states[at]) == np.stack([text[at], text[at + 1], text[at + 2]], axis=1)).all()


def test_many_frequent_pairs_are_not_gathered_in_one_place(spark):
    ids = np.array([0, 1, 2, 3, 0, 2, 3, 4, 0, 3, 1] * 10, np.int32)
    texts = spark.createDataFrame([(bytearray(collocations.squeezed(ids)),)] * 3, "ids binary")
    pairs = collocations.frequent_phrases(texts, 2, None, 30, 20)
    assert {tuple(r) for r in pairs.collect()} == {(1, 2, 30), (2, 3, 60), (3, 4, 30), (3, 1, 30)}
    looked_up = [collocations.known_pairs(pairs, 20, most) for most in (100, 1)]
    assert isinstance(looked_up[1].value, np.ndarray) and looked_up[1].value.nbytes == 1 << 17  # its size does not follow the pairs
    starts = [collocations.promising(ids, 3, known).tolist() for known in looked_up]
    assert starts[0] == starts[1]
