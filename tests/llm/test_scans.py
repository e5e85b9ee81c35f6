"""License notices and personal data against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import textwrap
import time

from made_up import ODD_TEXTS, documents, prose, with_odd_rows
from plain import personal_spans, phrase_places, words_of
from tripstream.llm.license_scan import CONTAINMENT, PHRASES, TEMPLATES, scan_licenses
from tripstream.llm.personal_data import KINDS, agreement, find_personal_data

NOTICES = [
    "All  RIGHTS\nreserved. CC-BY cc by by cc by",
    "general public license general public license",
    TEMPLATES["mit"][0] + " as is",
    " ".join(TEMPLATES["apache"][0].split()[::-1]),
    "\n".join([prose(1, 30), TEMPLATES["gpl"][1].replace("program", "tool"), prose(2, 10)]),
    " ".join(TEMPLATES["bsd"][0].split()[:8]),
]

# Addresses, numbers and keys are made up.
PRIVATE = [
    "a@b.c@d.e x.y+z@mail-1.example.org. @no.one me@host",
    "1.2.3.4.5 300.1.1.1 001.02.3.255 1..2.3.4 9.9.9.9.9.9.9.9",
    "4111 1111 1111 1111, 4111-1111-1111-1112 41111111111111111111 4 1 1 1",
    "+1 (555) 010-9999 +44 20 7946 0958 ext +1234567 ++49-30-123456 +",
    "\U0001f600 é me@x.yz 10.0.0.1 " * 30,
    *(f"{prose(k, 8)} token = \"{hashlib.sha1(bytes([k])).hexdigest()}\" {prose(k, 3)}" for k in range(1, 30)),
]


def test_phrases_and_words_match_plain_search(spark):
    texts = [*ODD_TEXTS, *NOTICES]
    for row in scan_licenses(documents(spark, texts)).collect():
        text = texts[row["doc_id"]]
        places = phrase_places(text, PHRASES)
        assert row["n_words"] == len(words_of(text))
        assert row["phrase_starts"].asDict() == places
        assert row["phrase_labels"] == [label for label in places if places[label]]


def test_templates_match_comparison_with_every_line(spark):
    texts = [*ODD_TEXTS, *NOTICES, *(t for group in TEMPLATES.values() for t in group)]
    templates = [(label, set(words_of(t))) for label, group in TEMPLATES.items() for t in group]
    labels = set()
    for row in scan_licenses(documents(spark, texts)).collect():
        lines = [set(words_of(line)) for line in (texts[row["doc_id"]] or "").split("\n")]
        scores = [(label, len(words & line) / len(words)) for line, (label, words) in itertools.product(lines, templates)]
        want = sorted((label, round(score, 9)) for label, score in scores if score >= CONTAINMENT)
        assert sorted((hit["label"], round(hit["score"], 9)) for hit in row["templates"]) == want
        labels |= {label for label, _ in want}
    assert labels == set(TEMPLATES)


def test_notices_wrapped_over_lines_are_found(spark):
    long = [(label, text) for label, group in TEMPLATES.items() for text in group if len(text) > 72]
    texts = [
        f"{prose(k, 300)}\n" + textwrap.fill(text, 72, initial_indent=" * ", subsequent_indent=" * ") + f"\n{prose(k, 9)}"
        for k, (_, text) in enumerate(long)
    ]
    # The words of a notice, but far apart.
    texts.append("\n".join(f"{word} {prose(k, 9)}" for k, word in enumerate(long[0][1].split())))
    rows = scan_licenses(documents(spark, texts)).collect()
    # A single line can hold enough of a template too, with a lower score.
    found = {r["doc_id"]: {hit["label"]: hit["score"] for hit in sorted(r["templates"])} for r in rows}
    assert len(long) >= 4 and not found.pop(len(long))
    assert found == {k: {label: 1.0} for k, (label, _) in enumerate(long)}


def test_personal_data_matches_plain_search(spark):
    texts = [*ODD_TEXTS, *PRIVATE]
    for row in find_personal_data(documents(spark, texts)).collect():
        found = {kind: [(s["start"], s["end"]) for s in row[kind]] for kind in KINDS[:4]}
        assert found == personal_spans(texts[row["doc_id"]])


def test_secrets_are_learned_from_votes(spark):
    plain_words = [f"chapter-{k}-of-the-long-story {prose(k, 9)}" for k in range(40)]
    rows = find_personal_data(documents(spark, [*PRIVATE, *plain_words])).collect()
    with_secret = {r["doc_id"] for r in rows if r["secret"]}
    assert with_secret == {k for k, text in enumerate(PRIVATE) if "token" in text}


def test_short_secrets_are_found_behind_telling_words(spark):
    """All passwords are made up."""
    secrets = ['login password = "hunter2024" ok', "api_key: k9-x7z2", "my_token=ab12cd"]
    plain_texts = ["the monkey: swing2 free", "the key: practice", "passwords are hard", "keys = ", *(f"chapter-{k}-of-the-story {prose(k, 9)}" for k in range(40))]
    rows = find_personal_data(documents(spark, [*secrets, *plain_texts, *PRIVATE])).collect()
    found = {r["doc_id"]: [s["found"] for s in r["secret"]] for r in rows if r["secret"]}
    assert [found.get(k) for k in range(3)] == [["hunter2024"], ["k9-x7z2"], ["ab12cd"]]
    assert not found.keys() & set(range(3, 3 + len(plain_texts)))


def test_texts_with_many_matches_take_time_in_proportion(spark):
    def seconds(n):
        text = " ".join(f"u{k}@mail.example" for k in range(n))
        start = time.monotonic()
        spans = find_personal_data(documents(spark, [text])).first()["email"]
        assert [(s["start"], s["end"]) for s in spans] == personal_spans(text)["email"] and len(spans) == n
        return time.monotonic() - start

    seconds(5000)
    assert seconds(40_000) < 10 * seconds(5000) + 1


def test_agreement_trusts_labelers_that_agree():
    belief = agreement({(1, 1, 1): 50, (0, 0, 0): 100, (1, 1, 0): 5, (0, 0, 1): 5})
    assert belief[1, 1, 0] > 0.5 > belief[0, 0, 1]


def test_scans_take_odd_and_missing_rows(spark):
    docs = with_odd_rows(documents(spark, ODD_TEXTS))
    for scan in (scan_licenses, find_personal_data):
        assert scan(docs).count() == len(ODD_TEXTS) + 2
        assert scan(docs.limit(0)).count() == 0
