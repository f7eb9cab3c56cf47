"""Quality statistics, licence phrases and URL rules against plain Python on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter

from lodgeflow.llm.license_scan import DRIFT, EXACT_PHRASES, MIN_COVER, TEMPLATES, scan_licenses
from lodgeflow.llm.quality_outliers import judge_quality
from lodgeflow.llm.url_filter import judge_urls
from tests.llm.rows import ODD, VOCABULARY, documents, prose


def statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_statistics_and_outliers(spark):
    rng = random.Random(8)
    rows = [*ODD, (800, "same line here\nsame line here\n\n\n é ß 漢字 # $ x"), (801, "a b c d e f a b c d e g h i j k l m n o p q r s t u v w x y z")]
    rows += [(i, prose(i, rng.randrange(80, 200)) + ".\n" + prose(i + 1000, 10)) for i in range(300)]
    rows += [(850, " ".join(f"{w}$$$ ###" for w in prose(3, 100).split())), (851, " ".join(w * 9 for w in prose(5, 120).split()))]
    got = judge_quality(spark, documents(spark, rows)).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == statistics(texts[r["doc_id"]])
        assert not (r["base_failed"] and r["kept"])
    kept = {r["doc_id"]: r["kept"] for r in got}
    assert not kept[850] and not kept[851]
    assert sum(kept[i] for i in range(300)) >= 297


PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def test_licence_phrases(spark):
    rng = random.Random(4)
    pool = [w for phrase in PHRASES for w in phrase] + ["CC", "By", "word", "é", "LICENSE"]
    rows = [*ODD, (700, "Licensed under the Apache License, very Version 2.0."), (701, "cc cc by/by cc-by")]
    rows += [(i, " ,".join(rng.choices(pool, k=40)) + ".") for i in range(60)]
    texts = dict(rows)
    got = scan_licenses(spark, documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if tuple(words[i:i + len(phrase)]) == phrase]
        starts, labels = [i for i, _ in found], {x for _, x in found}
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (len(words), len(found), ",".join(sorted(labels)))
        assert (r["first_word"], r["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
        assert labels <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert {r["doc_id"]: r["labels"] for r in got}[700] == "apache-2.0"


def labels_by_search(text: str) -> set[str]:
    """Labels of all templates that stand in the text with enough word pairs near one start."""
    words = re.findall(r"[a-z0-9]+", text.lower())
    places = {}
    for i, pair in enumerate(zip(words, words[1:])):
        places.setdefault(pair, []).append(i)
    found = {label for phrase, label in EXACT_PHRASES.items() if f" {phrase} " in f" {' '.join(words)} "}
    for phrase, label in TEMPLATES.items():
        wanted = list(zip(phrase.split(), phrase.split()[1:]))
        starts = [[i - k for i in places.get(pair, [])] for k, pair in enumerate(wanted)]
        best = max(sum(any(0 <= s - low <= DRIFT for s in near) for near in starts) for low in range(-len(wanted), len(words)))
        if best >= MIN_COVER * len(wanted):
            found.add(label)
    return found


def test_changed_licence_sentences(spark):
    rng = random.Random(12)
    rows, planted = [], {}
    for i, (phrase, label) in enumerate(TEMPLATES.items()):
        words = phrase.split()
        middle = len(words) // 2
        copies = [words]
        if len(words) > 12:
            copies += [words[:middle] + words[middle + 1:], [*words[:middle], "really", *words[middle:]]]
        broken = [w if k % 3 else "other" for k, w in enumerate(words)]
        for k, copy in enumerate([*copies, broken]):
            rows.append((10 * i + k, f"{prose(i, 30)} {' '.join(copy)}, {prose(i + 50, rng.randrange(40))}"))
            if copy is not broken:
                planted[10 * i + k] = label
    got = {r["doc_id"]: set(filter(None, r["labels"].split(","))) for r in scan_licenses(spark, documents(spark, rows)).collect()}
    assert got == {i: labels_by_search(text) for i, text in rows}
    assert all(label in got[i] for i, label in planted.items())
    assert all(not got[i] - set(EXACT_PHRASES.values()) for i in got.keys() - planted.keys())


def test_url_rules_and_models(spark):
    rng = random.Random(6)
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    odd = {1: (None, "", "", None), 2: ("no scheme", "", "", None), 3: ("http://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/"),
           4: ("https://example.net?x=/en/", "example.net", "", None), 5: ("x://badexample.com/de/", "badexample.com", "/de/", None),
           6: ("https://w.org/fr/a", "w.org", "/fr/a", "org/fr/"), 7: ("http://Q.net/a://b", "q.net", "/a://b", "net/"), 8: ("", "", "", None)}
    good = lambda: f"https://library.info/articles/{rng.choice(VOCABULARY)}-{rng.choice(VOCABULARY)}.html"
    bad = lambda: f"https://casino.info/win-{rng.randrange(9999)}/free-spin-{rng.randrange(9999)}.php"
    rows = [(i, u[0]) for i, u in odd.items()]
    rows += [(100 + i, good().replace("library.info", "w.org/fr")) for i in range(200)]
    rows += [(300 + i, bad().replace("casino.info", "x.net")) for i in range(200)]
    rows += [(500 + i, good()) for i in range(50)] + [(600 + i, bad()) for i in range(50)]
    got = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(got) == len(rows)
    for i, (_, host, path, rule) in odd.items():
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule if i != 4 else None)
        assert rule is None or got[i]["verdict"] == rules[rule]
    assert sum(got[500 + i]["verdict"] == "allow" for i in range(50)) >= 48
    assert sum(got[600 + i]["verdict"] == "block" for i in range(50)) >= 48
