"""Source divergence, page text and filter audit against plain versions on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from tracklink.llm.divergence import source_divergence
from tracklink.llm.filter_audit import audit_filters
from tracklink.llm.page_text import extract_pages, main_text
from tracklink.llm.transducer import Transducer

DOCUMENTS = "doc_id long, text string, lang string, source string, rank int"


def made_up_documents(seed=5, count=160):
    """Random short texts with nulls, copies, empty texts and one long one."""
    draw = random.Random(seed)
    words = ["the", "The", "été", "über", "a1b", "x", "$5", "WORD", "zebra", "z", "日本", "and", "\x0b", "or\nelse"]
    rows = []
    for k in range(count):
        text = " ".join(draw.choice(words) for _ in range(draw.choice([0, 1, 5, 40, 210, 400])))
        text = draw.choice([text, text, text, None, "", "same old words", "new " * 250])
        rows.append((k, text, draw.choice(["en", "en", "de", "", None]), draw.choice(["s1", "s2", "S3", None, "é"]), 7))
    rows.append((count, "longest " * 50_000, "en", "s1", 7))
    rows.append((count + 1, "nothing known twice", "lonely", "s1", 7))
    rows.append((count + 2, None, "lonely", "s2", 7))
    return rows


def expected_divergence(rows, top=200):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang].add(source)
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang, sources in groups.items():
        kept = sorted((t for t, n in docs[lang].items() if n >= 3), key=str.encode)

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for source in sources:
            p = shares(counts[lang, source])
            pairs = []
            for other in sources - {source}:
                q = shares(counts[lang, other])
                pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode(), other))
            more = [t for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in more]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def test_source_divergence(spark):
    rows = made_up_documents()
    for top in (200, 2):
        found = source_divergence(spark.createDataFrame(rows, DOCUMENTS).repartition(5), top=top).collect()
        assert len(found) == len(set(found))
        assert {(r["lang"], r["source"], r["part"], r["item"], r["value"], r["rank"]) for r in found} == expected_divergence(rows, top)
    assert source_divergence(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_many_blocks_give_the_same_divergence(spark, monkeypatch):
    rows = made_up_documents(seed=6)
    monkeypatch.setattr("tracklink.llm.divergence.BLOCK_CELLS", 20)
    found = source_divergence(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {(r["lang"], r["source"], r["part"], r["item"], r["value"], r["rank"]) for r in found} == expected_divergence(rows)


def test_transducer_numbers_its_terms():
    import numpy as np

    draw = random.Random(3)
    terms = sorted({"".join(draw.choices(["th", "er", "é", "on", "a"], k=draw.randint(1, 6))).encode() for _ in range(3000)})
    asked = terms + [b"", b"zz"] + [t[:-1] for t in terms[:99]] + [t + b"e" for t in terms[:99]]
    ends = np.cumsum([len(t) for t in asked])
    found = Transducer(terms).ordinals(np.frombuffer(b"".join(asked), np.uint8), ends - [len(t) for t in asked], ends)
    places = {t: k for k, t in enumerate(terms)}
    assert found.tolist() == [places.get(t, -1) for t in asked]


def expected_audit(rows, labels):
    first, marks, masks = {}, dict((d, (q, t)) for d, q, t in labels), defaultdict(list)
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", doc)
    for doc, text, _, source, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc,
        }
        masks[source or ""].append(({name for name in fails if fails[name]}, marks.get(doc, (0, 0))))
    out = set()
    for part, documents in masks.items():
        table = {}
        for order in permutations("ABCDE"):
            left = documents
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                failing = sum(name in d[0] for d in documents)
                table["".join(order), step] = (
                    len(left), len(gone), failing - len(gone), sum(d[0] == {name} for d in documents),
                    sum(d[1][0] == 1 for d in gone), sum(d[1][1] == 1 for d in gone),
                )
        removed = Counter()
        for (order, step), values in table.items():
            removed[order[step - 1]] += values[1]
        out |= {(part, order, step, *values, removed[order[step - 1]]) for (order, step), values in table.items()}
    return out


def test_filter_audit(spark):
    rows = made_up_documents(seed=8)
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 160, 3)] + [(5, None, 1), (9999, 1, 1)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    found = audit_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected_audit(rows, labels)
    assert audit_filters(documents.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


PROSE = "A paragraph long enough to be told from a menu by how much text there is for each of its tags."


def test_page_without_marked_article():
    page = f"""<body><form id=all><div class=top><a href=/>Home</a> <a href=/x>News</a></div>
      <div><h1>A title &amp; more</h1><p>{PROSE}<br>Second&nbsp; line.</p><p>Short.<script>var a = "</p>";</script></div>
      <div class="side-bar"><p>{PROSE}</p></div><div id="comments"><p>{PROSE}</p></div>
      <ul><li><a>One</a><li><a>Two</a></ul><footer>{PROSE}</footer></form>"""
    assert main_text(page) == f"A title & more\n{PROSE} Second line.\nShort."


def test_article_stays_whole():
    page = f"""<div class=story-list>{PROSE}</div><article><header><h1>Title</h1><span>by nobody</span></header><p>Few words.</div>
      <table><tr><td>1</table><aside>{PROSE}</aside><div hidden>{PROSE}</div><p>End.<section class=comments>{PROSE}</section></article>"""
    assert main_text(page) == "Title\nFew words.\n1\nEnd."


def test_odd_pages(spark):
    long = "<p>" + "word " * 200_000
    rows = [(1, None, "old"), (2, "", "old"), (3, "no markup at all", "old"), (4, "<nav>only a menu</nav>", "old"), (5, long, "old")]
    rows += [rows[2], (6, "<<p>a<!-- <b", "old"), (7, "</div></article>&#0;x&unknown;<p/>", "old")]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    texts = sorted((r["page_id"], r["text"]) for r in found)
    assert [t for t in texts if t[0] < 6] == [
        (1, ""), (2, ""), (3, "no markup at all"), (3, "no markup at all"), (4, ""), (5, long[3:].strip())
    ]
    assert all(r["n_chars"] == len(r["text"]) for r in found) and len(found) == len(rows)


def test_token_ids_of_long_white_space():
    import os

    from tokenizers import Tokenizer

    from tracklink.llm.packing import _token_ids

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 1_000_000):
        assert _token_ids(folder, text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_one_long_benchmark_item_among_short_ones():
    import time

    import numpy as np

    from tracklink.llm.decontamination import _leaks, build_index
    from tracklink.llm.words import text_slices, words_of

    draw = random.Random(2)
    texts = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(n)) for n in [20] * 1000 + [5000]]
    start = time.time()
    index = build_index(list(range(len(texts))), texts, 0.2, 0.99, 5)
    assert time.time() - start < 10
    words = texts[-1].split()
    words[100:3000:7] = ["edited"] * len(words[100:3000:7])
    import pyarrow as pa

    piece = next(text_slices(pa.array([f"before {' '.join(words)} {texts[5]}"])))
    found = words_of(piece, lower=True)
    assert {(item, edits) for _, item, _, edits in _leaks(index, found.hashes, found.bounds)} == {(1000, len(words[100:3000:7])), (5, 0)}
    assert len(np.unique(index.octaves)) == 2
