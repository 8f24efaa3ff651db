"""Secrets by form against plain patterns, and by name. All secrets here are made up."""

import re

import pytest

from storepulse.llm import queries
from storepulse.llm.secret_scan import literal_score, name_score, scan

FORMS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}
LEAST = {"assign": 12, "access": 18, "hex": 16}


def by_form(text):
    found = []
    for at, (kind, pattern) in enumerate(FORMS.items()):
        for m in re.finditer(pattern, text or "", re.ASCII):
            if len(m[2] if kind == "assign" else m[0]) >= LEAST[kind]:
                found.append((m.start(), at, f"{kind}:{m.start()}:{m.end()}"))
    return [name for *_, name in sorted(found)]


def named(text):
    return [text[s["start"] : s["end"]] for s in scan(text) if s["kind"] == "literal"]


ODD_FORMS = [
    "secret=token:abcdefghijkl",
    "PASSWORD = 'abcdefghijkl' apiKey:x-y_z.123=456",
    "toKen=abcdefghijkl paſswd: abcdefghijkl",
    "AKIAAKIA12345678901 AKIA1234567890123 0123456789abcdeF",
    "token=0123456789abcdef0123",
]


@pytest.mark.parametrize("text", [*ODD_FORMS])
def test_forms_equal_the_plain_patterns(text):
    assert [f"{s['kind']}:{s['start']}:{s['end']}" for s in scan(text) if s["kind"] != "literal"] == by_form(text)


@pytest.mark.parametrize(
    "source, secrets",
    [
        ("db_pwd = 'Made-up-1!'", ["Made-up-1!"]),
        ('DEFAULT = "Made-up-1!"\nlogin(user="me", password=DEFAULT)', ["Made-up-1!"]),
        ("A = 'Made-up-1!'\nB = A\nC = B\nclient.secret = settings.C", ["Made-up-1!"]),
        ('api_secret = "Made" + \'-up-1!\'', ["Made", "-up-1!"]),
        ("- name: DB_PASSWORD\n  value: Made-up-1!", ["Made-up-1!"]),
        ('{"clientSecret": "Made-up-1!"}', ["Made-up-1!"]),
        ('cfg["private_key"]: str = "Made-up-1!"', ["Made-up-1!"]),
        ('"Server=db;Pwd=Made-up-1!;"', ["Made-up-1!"]),
        ("greeting = 'Made-up-1!'", []),
        ("password = os.getenv('Made-up-1!')", []),
        ("password_file: Made-up-1!", []),
        ("password = '${MADE_UP_1}' # or 'changeme-123'", []),
        ("The secret: nobody knows. Password == 'Made-up-1!'", []),
    ],
)
def test_literals_count_by_the_name_they_end_up_in(source, secrets):
    assert named(source) == secrets


def test_names_and_literals_are_scored():
    assert name_score("keyboard") == name_score("sort_key") == name_score("tokenCount") == 0
    assert name_score("awsSecretAccessKey") == name_score("ssh-private-key") == 1
    assert literal_score("aaaaaaaaaaaa") == literal_score("short") == 0 < literal_score("swordfishes") < literal_score("Sw0rdfish!es")


def test_a_scan_takes_time_in_proportion_to_the_text():
    """Texts that make careless patterns start over at every sign."""
    for part in ("key:", "password= ", "token='", "a-", "password=a+", "' \" "):
        assert isinstance(scan(part * 100_000), list)
