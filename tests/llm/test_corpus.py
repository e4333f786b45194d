"""Corpus operators against direct computations over small made-up rows, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketspark.llm import (chat, decontamination, language, licences, lines, mixing, near_text, near_vectors,
                             personal_data, url_lists)
from marketspark.llm.tables import connected_components

DOCS = "doc_id long, text string, source string, base string"


def docs(spark, rows):
    """Rows of (doc_id, text, source) with an extra column whose name operators also use."""
    return spark.createDataFrame([(*r, "x") for r in rows], DOCS)


def words(rng, n):
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


def components(nodes, links):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_connected_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 101), (103, 101), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == components([*range(61), 100, 101, 103], edges)


def near_groups(rows):
    """Shingle set and component of every doc_id, from all pairs of texts."""
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t, _ in rows if i is not None}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return sets, components(sets, links)


@pytest.mark.parametrize("block", [near_text.BLOCK_SETS, 23])
def test_many_short_texts_with_the_same_opening(spark, monkeypatch, block):
    monkeypatch.setattr(near_text, "BLOCK_SETS", block)
    rng, opening = random.Random(8), "a b c d e f g h i j k l m n"
    rows = [(k, f"{opening} x{rng.randrange(60)} y{k}", "s") for k in range(250)]
    rows += [(300 + k, f"a b c d e f g h z{k}", "s") for k in range(100)]
    _, want = near_groups(rows)
    assert 150 < len(set(want.values())) < 170
    assert {r.doc_id: r.component_id for r in near_text.near_duplicates(docs(spark, rows)).collect()} == want


def test_near_duplicate_texts(spark):
    rng, rows = random.Random(3), []
    for group in range(12):
        first = words(rng, rng.choice([3, 8, 60, 200]))
        for _ in range(rng.choice([1, 2, 14])):
            changed = [w if rng.random() > 0.012 else "new" for w in first]
            rows.append((len(rows), rng.choice([" ", "\n\t"]).join(changed).upper(), "s"))
    rows += [(900, None, None), (901, "", "s"), (902, " \n", "s"), (903, "one", "s"), (904, "ONE", "s"), (rows[0][0], *rows[0][1:]),
             (905, "long " * 40_000 + "end", "s"), (None, "one", "s")]

    sets, want = near_groups(rows)
    got = near_text.near_duplicates(docs(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)
    assert near_text.near_duplicates(docs(spark, [])).count() == 0


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base + rng.standard_normal(base.shape) * 0.15, base[:5]])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (904, []), (905, [1.0, 2.0]), (None, [1.0, 2.0])]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    want = components(range(len(rows)), list(zip(*np.nonzero(near))))
    got = near_vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows) + len(odd)
    for r in got:
        if r.vec_id is not None and r.vec_id < 900:
            assert (r.n_links, r.component_id) == (near[r.vec_id].sum(), want[r.vec_id])
        else:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)


def test_url_lists_hold_only_while_listed(spark):
    day = lambda n: datetime(2025, 1, n)
    entries = [("Bad.example", day(5), True), ("http://bad.example/", day(10), False), ("ok.example/ads", day(1), True), (None, day(1), True)]
    captures = [(1, "https://www.bad.example/x?y", day(4)), (2, "http://bad.example:80", day(5)), (3, "http://bad.example", day(10)),
                (4, "http://ok.example/ads/1", day(2)), (5, "http://ok.example/adsense", day(2)), (6, None, day(2)),
                (7, "http://a.bad.example./", None), (2, "http://bad.example:80", day(5)), (8, "http://notbad.example", day(6))]
    got = url_lists.checked_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                                     spark.createDataFrame(entries, "pattern string, listed_at timestamp, listed boolean"))
    assert {r.page_id: r.blocked for r in got.collect()} == {1: False, 2: True, 3: False, 4: True, 5: False, 6: False, 7: False, 8: False}


def test_very_long_urls(spark):
    day = datetime(2025, 1, 1)
    entries = spark.createDataFrame([("bad.example/a/b", day, True)], "pattern string, listed_at timestamp, listed boolean")
    urls = ["http://bad.example/a/b" + "/x" * 50_000, "http://bad.example/a/" + "b/" * 50_000, "a." * 50_000 + "bad.example/a/b", "http://bad.example/a"]
    captures = spark.createDataFrame([(k, url, day) for k, url in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: r.blocked for r in url_lists.checked_captures(captures, entries).collect()}
    assert got == {0: True, 1: True, 2: False, 3: False}
    assert not any(r.blocked for r in url_lists.checked_captures(captures, entries.where("false")).collect())


# Patterns written out plainly, with the check that a match must pass.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda d, m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda d, m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda d, m: 13 <= len(d) <= 19 and sum(
        int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda d, m: 9 <= len(d) <= 15),
}


def test_personal_data_spans(spark):
    # All numbers and addresses are made up for the test.
    rng = random.Random(1)
    parts = ["a.b@c.de", "x@y", "é 1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567", "+1 2",
             "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0 0 0", "\n", " ", "ß", "-", "5", "@", "4111111111111111 5"]
    rows = [(k, "".join(rng.choice(parts) for _ in range(12)), "s") for k in range(150)]
    rows += [(200, None, "s"), (201, "", "s"), (202, "7" * 50_000, "s"), (203, "12,34 " * 3000 + "a@b.cd", "s"), (204, "a@b.cd " * 700, "s")]
    rows += [(300 + k, f"account: {1000000 + k * 7} and account: user{k}@mail.example", "s") for k in range(4)]
    rows += [(400 + k, f"login: user{k}@mail.example", "s") for k in range(30)] + [(500, "Login: id-4711-0815x", "s")]
    texts = {i: t or "" for i, t, _ in rows}
    for r in personal_data.personal_data(docs(spark, rows)).collect():
        want = [(k, m.start(), m.end()) for k, (p, good) in PLAIN.items() for m in re.finditer(p, texts[r.doc_id])
                if good(re.sub("[^0-9]", "", m.group()), m.group())]
        assert [tuple(x) for x in r.base] == want
        found = [texts[r.doc_id][x.start:x.end] for x in r.context]
        if r.doc_id >= 300:
            assert found == (["id-4711-0815x"] if r.doc_id == 500 else [])


def test_identifiers_found_by_context_and_shape(spark):
    # All names, numbers and keys are made up for the test.
    name = lambda k: chr(97 + k % 26) + chr(97 + k // 26)
    cards = [c for c in (f"4111 1111 {k:04d} 1111" for k in range(1000)) if PLAIN["card"][1](c.replace(" ", ""), c)][:30]
    rows = [(k, f'owner = "{name(k)}.miller@corp.example" paid', "s") for k in range(60)]
    rows += [(100 + k, f"charged {card} today", "s") for k, card in enumerate(cards)]
    more = {200: ('x owner = "anna_miller" y', ["anna_miller"]), 201: ('{"owner"= "josé"}', ["josé"]), 202: ("owner='k-77'", ["k-77"]),
            203: ("charged 4111 1111 1111 1112 today", ["4111 1111 1111 1112"]), 204: ("charged 12-34567 today", []),
            207: ("owner: id-77 20 times", []), 208: ("owner=id-77 20 times", ["id-77"]),
            205: ("charged twice today", []), 206: ('colour = "anna_miller"', [])}
    texts = {k: text for k, (text, _) in more.items()}
    found = {r.doc_id: r for r in personal_data.personal_data(docs(spark, rows + [(k, t, "s") for k, t in texts.items()])).collect()}
    assert all(len(found[k].base) == 1 and not found[k].context for k, _, _ in rows)
    assert {k: [texts[k][x.start:x.end] for x in found[k].context] for k in more} == {k: want for k, (_, want) in more.items()}


def test_chat_logs_fold_and_read_back(spark):
    hard = "\\<|end|>\n<|turn|>\\\\<\\|text|>"
    log = [(1, 1, 1, "start", "user", "dra"), (1, 2, 1, "delta", None, "ft"), (1, 3, 1, "edit", None, hard), (1, 5, 2, "delta", None, "b"),
           (1, 4, 2, "start", "assistant", "a"), (1, 4, 2, "start", "assistant", "a"), (1, 9, 3, "start", "assistant", "x"),
           (1, 10, 3, "regenerate", None, None), (1, 11, 3, "delta", None, hard), (2, 1, 1, "start", None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string")
    messages = chat.final_messages(events)
    want = [(1, 1, "user", hard), (1, 2, "assistant", "ab"), (1, 3, "assistant", hard), (2, 1, "", "")]
    assert sorted(map(tuple, messages.collect())) == want
    formatted = chat.rendered(messages)
    assert sorted((r.conv_id, r.message, r.role, r.text) for r in chat.read_back(formatted).collect()) == want
    one = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}[1]
    assert one.n_turns == 3 and one.loss_chars == 2 + len(hard)
    assert one.loss_sha256 == hashlib.sha256(("ab" + hard).encode()).hexdigest()
    with pytest.raises(Exception, match="unknown event kind"):
        chat.final_messages(events.withColumn("kind", F.lit("typo"))).collect()


def test_licences_by_canonical_text(spark):
    _, title, body = licences.KNOWN[0]
    rows = [(1, f"{title}\n\nCopyright (c) 2020 Someone\n\n{body}", "s"), (2, body.upper().replace("LICENSE", "LICENCE").replace(" ", "\n "), "s"),
            (3, body + " Also more.", "s"), (4, None, "s"), (5, "...", "s")]
    got = {r.doc_id: r for r in licences.licences(docs(spark, rows), licences.known_digests(spark)).collect()}
    assert {k: r.licence for k, r in got.items()} == {1: "MIT", 2: "MIT", 3: None, 4: None, 5: None}
    assert got[5].digest is None and got[4].digest is None


def test_longer_licences_in_their_usual_variants(spark):
    # Holders and years are made up for the test.
    whole = {name: f"{title}\n\n{body}" for name, title, body in licences.KNOWN}
    bsd = re.sub(r"(?m)^ *[0-9]\. ", "  * ", whole["BSD-3-Clause"]).replace("the copyright holder nor", "Example Org nor")
    texts = list(whole.items()) + [
        ("Apache-2.0", whole["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2024 Someone")),
        ("Apache-2.0", whole["Apache-2.0"].split("APPENDIX:")[0]),
        ("BSD-3-Clause", bsd.replace("\n\n", "\n\nCopyright (c) 2024, Someone\nAll rights reserved.\n\n", 1)),
        ("GPL-2.0", re.sub(r"51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307",
                           whole["GPL-2.0"])),
        (None, whole["GPL-3.0"][:20_000])]
    rows = [(k, text, "s") for k, (_, text) in enumerate(texts)]
    got = {r.doc_id: r.licence for r in licences.licences(docs(spark, rows), licences.known_digests(spark)).collect()}
    assert [got[k] for k in range(len(texts))] == [name for name, _ in texts]
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0", "GPL-3.0"} <= set(whole)


def test_boilerplate_lines(spark):
    rows = [(k, f"own {k}\n shared \nrare {k % 3}", f"s{k}") for k in range(12)]
    rows += [(50 + k, "one site\n\nmore", "s1") for k in range(30)] + [(90, None, "s1"), (91, "shared", None), (91, "shared", None)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in lines.without_boilerplate(docs(spark, rows), min_sites=10).collect()}
    assert got[0] == (rows[0][1], 0) and got[5] == ("own 5\nrare 2", 1)
    assert got[50] == ("one site\n\nmore", 0) and got[90] == (None, 0) and got[91] == ("", 1)


def test_boilerplate_goes_only_from_texts_that_hold_it(spark):
    rows = [(k, f"shared\nown {k}", f"s{k}") for k in range(9)] + [(50, "shared\nfirst", "s1"), (50, "second\nshared\nlast", "s2"), (None, "shared", "s3")]
    frame = docs(spark, rows).withColumnRenamed("base", "places")
    got = sorted((str(r.doc_id), r.text) for r in lines.without_boilerplate(frame).collect())
    assert got == sorted([("0", "shared\nown 0"), *[(str(k), f"own {k}") for k in range(1, 9)], ("50", "first"), ("50", "second\nlast"), ("None", "shared")])
    assert lines.without_boilerplate(docs(spark, [])).count() == 0


def test_a_line_on_nine_sources_is_boilerplate(spark):
    rows = [(k, "on nine\non eight" if k < 8 else "on nine", f"s{k}") for k in range(9)]
    got = {r.doc_id: r.text for r in lines.without_boilerplate(docs(spark, rows)).collect()}
    assert got == {0: "on nine\non eight", **{k: "on eight" for k in range(1, 8)}, 8: ""}


def test_mixture_follows_weights(spark):
    rows = [(k, "t", "big" if k % 10 else "small") for k in range(20_000)] + [(90_000, None, None)]
    got = mixing.mixed(docs(spark, rows), {"big": 1, "small": 3}, size=2.0)
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert counts.keys() == {"big", "small"} and abs(counts["small"] / 30_000 - 1) < 0.03 and abs(counts["big"] / 10_000 - 1) < 0.04
    again = mixing.mixed(docs(spark, rows[::-1]), {"big": 1, "small": 3}, size=2.0)
    assert got.select("doc_id", "copy").exceptAll(again.select("doc_id", "copy")).isEmpty()
    low, table = mixing.poisson_table(2000.0)
    mass = np.diff(table, prepend=0)
    assert abs(mass.sum() - 1) < 1e-9 and abs((mass * (low + np.arange(len(mass)))).sum() - 2000) < 1e-5


def test_mixture_draws_rows_without_an_id_by_their_text(spark):
    rows = [(None, f"text {k}", "s") for k in range(4000)]
    frame = docs(spark, rows).withColumnRenamed("base", "rate")
    assert abs(mixing.mixed(frame, size=1.0).count() / 4000 - 1) < 0.08
    assert mixing.mixed(docs(spark, [])).count() == 0


def test_short_benchmark_items_and_offsets(spark):
    rng = random.Random(4)
    item = " ".join(words(rng, 12))
    benchmark = spark.createDataFrame([(1, "a"), (2, "to be"), (3, item)], "item_id long, text string")
    rows = [(1, "a to be", "s"), (2, f"\u0130\u0130 \u0130 {item} end", "s")]
    got = decontamination.leaks(docs(spark, rows), benchmark).collect()
    assert [(r.doc_id, r.item_id, rows[1][1][r.start:r.end]) for r in got] == [(2, 3, item)]
    assert decontamination.without_leaks(docs(spark, rows), benchmark.where("false")).count() == 2


def test_benchmark_items_within_the_edit_budget(spark):
    rng = random.Random(8)
    items = [(k, " ".join(words(rng, 30))) for k in range(20)] + [(90, None), (91, " ."), (0, "again " * 9)]
    one = items[3][1]
    edited = one[:50] + "x" + one[52:90] + one[92:]
    rows = [(1, f"Text before. {one.upper().replace(' ', ', ')}! After", "s"), (2, f"é {edited} end", "s"), (3, " ".join(words(rng, 3000)), "s"),
            (4, one[:len(one) // 2], "s"), (5, None, "s"), (6, "", "s")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.leaks(docs(spark, rows), benchmark).collect()}
    assert got.keys() == {1, 2} and got[1].distance == 0 and 0 < got[2].distance <= 6
    assert rows[1][1][got[2].start:got[2].end] == edited
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs(spark, rows), benchmark).collect()) == [3, 4, 5, 6]


def test_edit_distance_against_the_table_method():
    rng = random.Random(2)
    for _ in range(200):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))) for n in (12, 30))
        row = list(range(len(item) + 1))
        best = row[-1]
        for char in text:
            last, row = row, [0]
            for k, own in enumerate(item):
                row.append(min(last[k] + (own != char), last[k + 1] + 1, row[k] + 1))
            best = min(best, row[-1])
        assert decontamination.closest_end(decontamination.masks(item), len(item), text)[0] == best


def test_languages_of_held_out_texts(spark, mid_dir):
    landed = spark.read.parquet(f"{mid_dir}/documents.parquet")
    network = language.train(landed.where("doc_id % 3 != 1"))
    got = language.with_language(landed.where("doc_id % 3 = 1 and lang is not null"), network).select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in got) / len(got) > 0.95
    odd = docs(spark, [(1, None, "s"), (2, "123 !", "s"), (3, "the " * 60_000, "s")])
    assert [r.lang_pred for r in language.with_language(odd, network).orderBy("doc_id").collect()][:2] == ["und", "und"]
    with pytest.raises(ValueError):
        language.with_language(odd.withColumn("Score", F.lit(1)), network)
    empty = language.train(landed.where("false"))
    assert {r.lang_pred for r in language.with_language(odd, empty).collect()} == {"und"}
