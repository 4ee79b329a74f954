"""Generate synthetic labelled lines for training a PII tagger when no labelled data is available.

All addresses and numbers are random. They include formats that the regexes miss, mixed with hard
negatives such as dates, prices, versions and keys.
"""

import string
from random import Random

from haberdash.llm.semi_crf import TrainingExample, Span

# Template placeholders: # is any digit, N is 1-9, C is 2-9, B is a number up to 255, S a sequence
# of numbers, W a word, X an alphanumeric string, and T a top-level domain.
FORMS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.##@W#.W.T",
        "W##@W.W.T",
        "W_W@W-W.T",
        "W+W@W.T",
        "W@W#.T",
        "W [at] W [dot] T",
        "W(at)W(dot)T",
        "W.W [at] W.T",
        "W (at) W (dot) T",
        "W[at]W.T",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+N# # ## ## ## ##",
        "+N# ## #### ####",
        "+N# ### #######",
        "+1-N##-###-####",
        "+N##########",
        "(N##) ###-####",
        "N##-###-####",
        "N##.###.####",
        "0N ## ## ## ##",
        "0N.##.##.##.##",
        "0N# #### ####",
        "1-8##-###-####",
        "0N########",
    ),
    "card": (
        "C###############",
        "C###############",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ),
    "ip": ("B.B.B.B", "B.B.B.B", "B.B.B.B", "B[.]B[.]B[.]B", "B(dot)B(dot)B(dot)B"),
}

LOOKALIKES = (
    "N",
    "N.",
    "N#",
    "N##",
    "N###",
    "N#####",
    "N#######",
    "N.#",
    "N.#.",
    "N.#.##",
    "vN.#.#",
    "N#.#.N####.N###",
    "20##-0N-1#",
    "0N/1#/20##",
    "1#.0N.19##",
    "19##-20##",
    "(20##)",
    "1#:3#",
    "1#:3#:4#",
    "$N#.##",
    "N,###.##",
    "N,###,###",
    "N ### ###",
    "N#%",
    "N# N# N#",
    "N## N## N##",
    "19## 19## 20## 20##",
    "978-#-###-#####-#",
    "1#########",
    "1############",
    "N.##############",
    "N##-N##",
    "W-N###",
    "W#",
    "@W",
    "W @ N#",
    "X",
    "X",
    "W=X",
    'W = "X"',
    "W.T/N###",
    "W.W.T",
    "1###############",
    "1##################",
    "S",
    "S",
    "S",
    "B,B,B,B,B",
    "N#.####, N#.####",
)

CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact"),
    "phone": ("phone", "tel", "call", "fax", "mobile"),
    "card": ("card", "visa", "payment"),
    "ip": ("ip", "host", "server"),
    None: ("version", "order", "isbn", "page", "total", "date", "id"),
}

TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "fr", "de", "es", "io", "co.uk")

_AFFIXES = (
    *[("", "")] * 12,
    ("", "."),
    ("", "."),
    ("", ","),
    ("", ";"),
    ("", "!!"),
    ("", " |"),
    ("(", ")"),
    ("<", ">"),
    ('"', '"'),
    *(("", char * 3) for char in "#*$%&"),
)


def generate_synthetic_examples(
    count: int = 3200, seed: int = 0
) -> list[TrainingExample]:
    """Generate short lines with one or two entities or lookalikes each, deterministically per seed."""
    rng = Random(seed)
    return [_generate_line(rng) for _ in range(count)]


def _generate_line(rng: Random) -> TrainingExample:
    text, spans = _generate_filler(rng), []
    for _ in range(rng.choice((1, 1, 2))):
        kind = rng.choice([*FORMS, None, None, None])
        if rng.random() < 0.25:
            text += rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice((" ", ": "))
        prefix, suffix = rng.choice(_AFFIXES)
        value = "".join(
            _fill_placeholder(char, rng)
            for char in rng.choice(FORMS.get(kind, LOOKALIKES))
        )
        if kind:
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
        text += f"{prefix}{value}{suffix} {_generate_filler(rng)}"
    return text.rstrip(), spans


def _generate_filler(rng: Random) -> str:
    separators = rng.choices(
        (" ", ", ", ". "), (8, 1, 1), k=rng.choice((0, 1, 2, 3, 4))
    )
    return "".join(_fill_placeholder("W", rng) + separator for separator in separators)


def _fill_placeholder(char: str, rng: Random) -> str:
    match char:
        case "#" | "N" | "C":
            return str(rng.randint("#NC".index(char), 9))
        case "S":
            start = rng.randint(1, rng.choice((9, 50)))
            step = rng.choice((1, 2, 2, 5))
            return " ".join(f"{start + step * i:02}" for i in range(rng.randint(4, 6)))
        case "B":
            return str(rng.randint(0, rng.choice((9, 99, 255, 255))))
        case "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        case "X":
            alphabet = rng.choice(
                (string.hexdigits[:16], string.ascii_letters + string.digits)
            )
            return "".join(rng.choices(alphabet, k=rng.randint(8, 32)))
        case "T":
            return rng.choice(TOP_LEVEL_DOMAINS)
    return char
