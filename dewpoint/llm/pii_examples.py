"""Synthetic PII training sentences for users who have no labelled data of their own.

All values are randomly generated rather than taken from real people. About half the sentences
contain synthetic PII, and the rest a hard negative such as an order number, a date or a checksum.
"""

import random
import string
from collections.abc import Iterator

from dewpoint.llm.pii_candidates import extract_digits, iban_remainder, luhn_remainder

# In the templates below, each placeholder is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "*": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": string.ascii_uppercase + "234567",
    "?": string.ascii_letters + string.digits,
}

# Each entry is (PII kind, context prefixes, value templates). A kind of None marks a hard negative.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        ("", "write to ", "e-mail: ", "contact "),
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~~(at)~~~~.de",
            "~~~~~## at ~~~~~ dot org",
        ),
    ),
    (
        "ip",
        ("", "client ", "login from ", "IP address: "),
        (
            "2001:db8:****::***",
            "2a0#:****:***:****:****:**:****:****",
            "fe80::****:****:**:****",
        ),
    ),
    (
        "card",
        ("", "", "card ", "Visa: ", "paid with ", "Karte ", "#.##.### "),
        (
            "4###############",
            "5###.####.####.####",
            "37## ###### #####",
            "4###/####/####/####",
        ),
    ),
    (
        "phone",
        ("", "call ", "Tel. ", "phone: ", "mobile ", "fax "),
        (
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "0% ## ## ## ##",
            "0%## #######",
        ),
    ),
    ("phone", ("call ", "Tel. ", "phone: "), ("%#########", "%## ### ###", "%##-####")),
    (
        "iban",
        ("", "IBAN ", "transfer to ", "Konto: "),
        (
            "DE00 #### #### #### #### ##",
            "GB00^^^^##############",
            "ES00 #### #### #### #### ####",
        ),
    ),
    (
        "ssn",
        ("", "SSN ", "social security no. "),
        ("1##-%#-###%", "5##-#%-%###", "3##-%#-#%##"),
    ),
    ("ssn", ("SSN: ", "social security number "), ("4##%####%", "2## %# ###%")),
    (
        "secret",
        (
            "password=",
            "pwd: ",
            'token = "',
            "api_key=",
            '"secret": "',
            "Passwort: ",
            "AUTH_KEY='",
        ),
        (
            "?" * 8,
            "~~~~^~##!",
            "?" * 14,
            "*" * 16,
            "*" * 20,
            "*" * 32,
            "*" * 40,
            "?" * 48,
        ),
    ),
    ("secret", ("Bearer ", "with the key ", "token "), ("?" * 24, "*" * 32, "?" * 64)),
    (
        "secret",
        ("", "", "key ", "id="),
        ("AKIA" + "&" * 16, "ASIA" + "^" * 16, "ghp_" + "?" * 36, "sk-" + "?" * 40),
    ),
    (
        None,
        (
            "",
            "order ",
            "invoice no. ",
            "tracking: ",
            "ISBN ",
            "serial ",
            "item ",
            "timestamp ",
        ),
        (
            "#" * 7,
            "#" * 9,
            "1" + "#" * 9,
            "1" + "#" * 12,
            "#" * 16,
            "978-#-##-######-#",
        ),
    ),
    (
        None,
        ("order ", "part ", "ref. ", "model "),
        ("###-###-####", "###-##-####", "^^##########"),
    ),
    (
        None,
        ("", "", "dated ", "total: ", "pages "),
        (
            "20##-0%-1#",
            "1#.0%.20##",
            "19##-20##",
            "## ### ###",
            "###.###.###",
            "###-####",
        ),
    ),
    (
        None,
        ("", "scores: "),
        (
            "## ## ## ## ## ##",
            "19## 19## 20## 20##",
            "##.####### ##.######",
            "1#:##:##",
        ),
    ),
    (
        None,
        ("", "commit ", "sha1: ", "md5=", "checksum ", "uuid "),
        (
            "*" * 16,
            "*" * 32,
            "*" * 40,
            "*" * 64,
            "********-****-4***-a***-************",
        ),
    ),
    (
        None,
        ("", "name=", "Note: ", 'class = "', "color: ", "width=", "version: "),
        (
            "~" * 6,
            "^~~~~~~~~",
            "~~~~~_~~~~~~_~~~~",
            "####px",
            "#.##.#-rc#",
            "^" * 17,
            "^" * 20,
        ),
    ),
    (
        None,
        ("password: ", "token = ", "key: "),
        ("required", "xxxxxxxx", "<hidden>", "changed."),
    ),
    (
        None,
        ("", "see "),
        ("more at ~~~~~~.com or dot ~~", "~~~ @ ~~~~.~~~~~~~~~", "std::abc"),
    ),
)

_FILLER_WORDS = "the a we it was for and then here please thanks und mit pour avec con today".split()


def generate_synthetic_examples(count: int, seed: int) -> Iterator[dict]:
    """Yield `count` rows of `text` and its PII `spans`, deterministically for a given `seed`."""
    rng = random.Random(seed)

    def render_random_template(templates: tuple[str, ...]) -> str:
        return "".join(
            rng.choice(_ALPHABETS.get(char, char)) for char in rng.choice(templates)
        )

    def generate_filler() -> str:
        return " ".join(rng.choices(_FILLER_WORDS, k=rng.randrange(8)))

    for _ in range(count):
        is_positive = rng.random() < 0.5
        kind, prefixes, templates = rng.choice(
            [entry for entry in _EXAMPLE_TEMPLATES if bool(entry[0]) == is_positive]
        )
        prefix = f"{generate_filler()} {render_random_template(prefixes)}"
        value = _with_check_digits(kind, render_random_template(templates))
        suffix = prefix[-1] if prefix[-1] in "\"'" else rng.choice(("", "", ","))
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
            if kind
            else []
        )
        yield {"text": f"{prefix}{value}{suffix} {generate_filler()}", "spans": spans}


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        return f"{value[:-1]}{-luhn_remainder(extract_digits(value)[:-1] + '0') % 10}"
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
