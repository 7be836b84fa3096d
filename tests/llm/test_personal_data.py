import hashlib
import random
import re

from linkrank.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = sum(digits[-1::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 16 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_plain_patterns_against_python(spark):
    """Texts put together at random from made-up pieces of addresses and numbers."""
    draw = random.Random(4)
    pieces = ["a", "b.c", "@", ".", "-", " ", "+", "(", ")", "é", "7", "25", "300", "10.0.0.1", "+49 30 12345", "4111 1111 1111 1111", "x@y.z"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(1, 25))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {row.id: [tuple(span) for span in row.seeds] for row in personal_data.find_personal_data(docs).collect()}
    assert found == {
        i: [
            (kind, match.start(), match.end())
            for kind, pattern in PLAIN.items()
            for match in re.finditer(pattern, text)
            if valid(kind, match.group())
        ]
        for i, text in enumerate(texts)
    }


def test_secrets_and_contexts_learnt_from_them(spark):
    """All secrets here are made up for the test."""
    secrets = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(9)]
    texts = [f'set token = "{secret}" here' for secret in secrets[:7]]
    texts += [f"requests signed with {secret} pass" for secret in secrets[:7]]
    texts += [f"requests signed with {secrets[7]} pass"]  # only its context tells
    texts += [f"the commit {secrets[8]} is fine", "the token = abc and key: internationalisation", "signed with 20261231"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {
        row.id: [texts[row.id][span.start : span.end] for span in row.secrets]
        for row in personal_data.find_personal_data(docs).collect()
    }
    expected = [[secret] for secret in [*secrets[:7], *secrets[:8]]] + [[], [], []]
    assert found == dict(enumerate(expected))
