"""Licences, personal data, secrets and chat formatting against brute force, on texts made up for the tests."""

import json
import re

from pyspark.sql import functions as F
from strata.llm import chat, licenses, personal_data, secrets

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Made-up personal data, well-formed and not.
PERSONAL = [
    None, "", "a@b.cd@e.fg x@y@z.com", "\U0001f389 a.b+c@d-e.co.uk.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255", "4111 1111 1111 1111, 4111-1111-1111-1112",
    "+1 (555) 010-9999 +12 +1234567890123456", "call 555 010 9999 now", "a" * 100_000, "1 " * 50_000, "ann (at) mail (dot) org", "x@y.z " * 50,
]


def luhn(value):
    digits = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def valid(kind, value):
    n = len(re.sub("[^0-9]", "", value))
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")), "card": 13 <= n <= 19 and luhn(value), "phone": 9 <= n <= 15}[kind]


def test_known_personal_data(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    model = personal_data.fit_span_classifier(docs)
    for r in personal_data.with_personal_data(docs, model).collect():
        expected = [(k, m.start(), m.end()) for k, p in FORMS.items() for m in re.finditer(p, r.text or "") if valid(k, m[0])]
        assert [tuple(s) for s in r.known] == expected
    assert personal_data.fit_span_classifier(docs.limit(0)) is None


def test_beliefs_follow_reliable_labelers():
    # Two labelers agree; the third says yes to everything.
    belief = personal_data.labeler_beliefs({(1, 1, 1): 50, (-1, -1, 1): 50})
    assert belief[1, 1, 1] > 0.9 > 0.1 > belief[-1, -1, 1]


def test_secrets_are_told_from_numbers_and_addresses(spark):
    # Made-up credentials in made-up sentences.
    keys = [f"password={k:08x}9f3b7a61" for k in range(10**9, 10**9 + 40 * 7919, 7919)]
    plain = [f"write to person{k}.some@mail.example.org or see 10.20.30.{k}" for k in range(40)]
    texts = [None, "", *keys, *plain, 'token = "77aa01bc9d2e44f0a1b2c3d4"']
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, length int")
    found = {r.doc_id for r in secrets.scan_secrets(docs).filter("secret").collect()}
    assert found == {*range(2, 42), len(texts) - 1}
    assert secrets.scan_secrets(docs.limit(0)).count() == 0


def test_announced_values_of_any_form_are_judged(spark):
    # Made-up credentials: without a digit, short, punctuated, of several words, and beside each other.
    said = {
        'password = "CorrectHorseBattery"': ["CorrectHorseBattery"], "password: Tr0ub4dor&3.": ["Tr0ub4dor&3"], "pwd=x7!": ["x7!"],
        "{'secret': 'four plain words here'}": ["four plain words here"], "go?token=Qz&auth=Rk9&page=2": ["Qz", "Rk9"],
        "token password: P@ssw0rd!": ["P@ssw0rd!"], "a secret garden": ["garden"], "api_key=0f9e8d7c6b5a4f3e": ["0f9e8d7c6b5a4f3e"],
    }
    keys = [f"password={k:08x}9f3b7a61" for k in range(10**9, 10**9 + 40 * 7919, 7919)]
    plain = [f"write to person{k}.some@mail.example.org, a secret place, or see 10.20.30.{k}" for k in range(40)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate([*said, *keys, *plain])], "doc_id long, text string, source string")
    found = secrets.scan_secrets(docs).filter(F.col("doc_id") < len(said)).orderBy("start").collect()
    for i, (text, values) in enumerate(said.items()):
        got = [r for r in found if r.doc_id == i]
        assert [r.value for r in got] == values
        assert all(text[r.start : r.end] == r.value for r in got)
    assert {0, 1, 5, 7} <= {r.doc_id for r in found if r.secret} and not any(r.secret for r in found if r.doc_id == 6)


def test_findings_of_one_kind_share_its_verdict(spark):
    # Made-up addresses and credentials.
    clean = ["see https://example.org/page/12345", "person1.some@mail.example.org", "10.20.30.40:8080/1"]
    leaked = ["password=4f3e2d1c9f3b7a61", "password=5a4b3c2d9f3b7a61"]
    for texts, verdict in ((clean, False), (leaked, True)):
        docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
        assert [(r.secret, r.probability) for r in secrets.scan_secrets(docs).collect()] == [(verdict, float(verdict))] * len(texts)


def test_notices_and_expressions(spark):
    texts = [None, "", "MIT License. The mit-license; CC BY-NC", "GNU General\nPublic License", "xmit license", "é mit license",
             "SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND BSD-3-Clause\nx"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.x for r in docs.select("doc_id", licenses.licenses(F.col("text")).alias("x")).collect()}
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].last_word, got[2].base_labels) == (8, 3, 0, 5, ["cc-by", "mit"])
    assert (got[3].base_labels, got[4].n_base, got[5].first_word) == (["gpl"], 0, 1)
    assert got[6].labels == ["bsd", "gpl", "mit"] and got[6].score == 1.0
    assert (got[0].n_words, got[0].first_word, got[0].score) == (0, None, 0.0)
    assert licenses.evaluate("GPL-2.0-only WITH Classpath-exception-2.0 OR MIT").freedom == 1.0
    assert licenses.evaluate("MIT OR GPL-2.0 AND CC-BY-NC-4.0").freedom == 1.0
    assert all(licenses.evaluate(x) is None for x in ("", "MIT OR", "(MIT", "MIT)", "OR MIT", "MIT GPL", "()"))


def test_expressions_end_where_other_text_begins():
    tag = "SPDX-License-Identifier:"
    expected = {
        f"/* {tag} MIT */ int main() {{": (["mit"], 1.0), f"{tag} MIT.": (["mit"], 1.0), f"<!--{tag} MIT-->": (["mit"], 1.0),
        f"# {tag} GPL-2.0-only OR MIT import os (and more)": (["gpl", "mit"], 1.0), f'"{tag} GPL-2.0+", "x"': (["gpl"], 0.4),
        f"{tag} MIT and other words follow": (["mit"], 1.0), f"{tag} mit and gpl-2.0 follow": (["gpl", "mit"], 0.4),
        f"{tag} mit or zlib": (["mit", "zlib"], 1.0), f"({tag} (MIT OR Apache-2.0)) x": (["apache", "mit"], 1.0),
        f"{tag} (MIT OR GPL-3.0-only": (["gpl", "mit"], 1.0), f"{tag} MIT x {tag} MPL-2.0 y": (["mit", "mpl"], 0.6), f"{tag} */ x": (["x"], 0.0), f"{tag} OR": ([], 0.0),
    }
    automaton = licenses._automaton()
    assert {t: (r["labels"], r["score"]) for t in expected for r in [licenses.scan(t.encode(), automaton)]} == expected


def test_turns_survive_formatting(spark):
    # Made-up turns full of markup.
    said = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", r"<\|im_end|> <\\s> \n", "<<SYS>>", "", None, "<"]
    rows = [(1, k, role, t) for k, t in enumerate(said) for role in ("user", "assistant")] + [(None, None, "odd\nrole\\n", "x"), (2, 0, None, "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(turns)
    got = {r.conv_id: r for r in out.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                                            chat.read_loss_text(F.col("formatted"), F.col("loss")).alias("said")).collect()}
    assert [tuple(t) for t in got[1].turns] == [(role, t or "") for t in said for role in ("assistant", "user")]
    assert got[1].said == "".join(t or "" for t in said)
    assert "[INST]" not in got[1].formatted and got[1].formatted.count("<|im_start|>") == 2 * len(said)
    assert [tuple(t) for t in got[None].turns] == [("odd\nrole\\n", "x")] and [tuple(t) for t in got[2].turns] == [("", "y")]


def test_layouts_of_mixed_records(spark):
    records = [{"text": "q", "role": "user"}, {"messages": [{"content": "q", "role": "user"}, {"role": "assistant", "content": "a"}]},
               {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, {"response": "a", "prompt": "q"},
               {"instruction": "q", "input": "", "output": "a"}, {"other": 1}]
    table = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] + [(9, None), (10, "{broken")], "id int, record string")
    got = {r.id: r.turns and [tuple(t) for t in r.turns] for r in chat.canonical_turns(table).collect()}
    both = [("user", "q"), ("assistant", "a")]
    assert got == {0: [("user", "q")], 1: both, 2: both, 3: both, 4: both, 5: None, 9: None, 10: None}


def test_letters_of_words_follow_each_other_more_likely_than_random_ones(spark):
    """Values made up for the test; all have one length and no digits but those that make them candidates."""
    words = ["correct", "horse", "battery", "staple", "restore", "letter", "carrots"]
    values = ["correcthorse1", "restoreletter1"[1:], "xqzvkjwpfhgb1", "x1", ""]
    docs = spark.createDataFrame([(i, f'password = "{v}"', None) for i, v in enumerate(values)], "doc_id long, text string, source string")
    got = {r.value: r.transitions for r in secrets.findings(docs, words).collect()}
    assert min(got[values[0]], got[values[1]]) > got[values[2]] + 0.5
    table = secrets.letter_transitions(words)
    assert abs(got["x1"] - table[24 * 28 + 27]) < 1e-9
    assert all(abs(r.transitions + 3.332) < 0.001 for r in secrets.findings(docs, []).collect())
