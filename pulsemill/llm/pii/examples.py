"""Synthetic annotated sentences for training a PII detector when no labelled corpus exists."""

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pulsemill.llm.batches import Batches
from pulsemill.llm.pii.candidates import (
    CUES,
    NEGATIVE_CUES,
    iban_remainder,
    luhn_remainder,
)
from pulsemill.workspace import materialize

# In a template, # is a digit, % a number up to 255, ^ a hexadecimal digit, * a letter or digit,
# & an uppercase letter or digit, and ~ a word. These templates identify a PII type without context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~.~@~.com",
        "~ [at] ~ [dot] org",
        "~(at)~.net",
        "~é##@~.de",
        "~ (at) ~ (dot) com",
    ),
    "ip": (
        "%.%.%.%",
        "%[.]%[.]%[.]%",
        "^^^^:" * 7 + "^^^^",
        "2001:^^^::^^^^:^^^",
        "fe80::^^^^:^^",
    ),
    "card": ("4" + "#" * 15, "#" * 16, "5### #### #### ####", "4###-####-####-####"),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+## # ## ## ## ##",
    )
    + (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ### #######",
        "+#-###-###-####",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE00" + "#" * 18,
        "GB00 WEST #### #### #### ##",
        "ES00 #### #### #### #### ####",
    ),
    "secret": (
        *(
            "AKIA" + "&" * 16,
            "AIza" + "*" * 35,
            "ghp_" + "*" * 36,
            "sk_live_" + "*" * 24,
        ),
        "eyJ" + ".".join(["*" * 30] * 3),
        "\n".join(
            [
                "-----BEGIN PRIVATE KEY-----",
                "*" * 64,
                "*" * 64,
                "-----END PRIVATE KEY-----",
            ]
        ),
    ),
}
# These templates count as PII only when preceded by a cue.
_AMBIGUOUS_TEMPLATES = {
    "card": ("#" * 16, "#" * 15, "#### #### #### ####"),
    "phone": ("#" * 10, "0### ######", "0# ## ## ## ##", "###-####"),
    "national_id": ("#" * 9, "### ## ####"),
    "secret": ("^" * 32, "^" * 40, "^" * 64, "*" * 22, "*" * 10, "~##!"),
}
_NON_PII_TEMPLATES = (
    *(
        "####-##-##",
        "##.##.####",
        "##/##/####",
        "##:##:##",
        "####-##-## ##:##",
        "####-####",
    ),
    *(
        "#.##.#.####",
        "9##.%.%.7##",
        "978-#-###-#####-#",
        "# ### ###",
        "###.###.###",
        "#.########",
    ),
    *(
        "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
        "~/~/~-####/~",
        "https://~.com/~/####",
        "~_~_~_v#",
    ),
    *("~@~", "% % % % % %", "(####) ##-###", "~", "~-~", "AB## #### ####", "#" * 13),
)
_CUE_SEPARATORS = (" ", " ", ": ", " = ", "=", ' = "', ': "', " is ", " number ")
_ENDINGS = (" ", " ", " ", ". ", ", ", "\n", "! ", "; ", ") ", "* ")


def generate_synthetic_annotations(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans``, mixing random PII with hard negatives."""

    def generate_batches(batches: Batches) -> Batches:
        span_struct = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_struct)})
        for batch in batches:
            rows = [
                _generate_sentence(Random(f"{seed}:{row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    # Materialize, because two Python operators in one task would double the workers per executor.
    return materialize(
        spark.range(count, numPartitions=4).mapInArrow(generate_batches, schema)
    )


def _generate_sentence(rng: Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        text += "".join(
            _generate_word(rng) + rng.choice(_ENDINGS) for _ in range(rng.randrange(7))
        )
        kind, cue, values = _generate_mention(rng)
        text += cue and cue + rng.choice(_CUE_SEPARATORS)
        for value in values:
            if kind:
                spans.append(
                    {"kind": kind, "start": len(text), "end": len(text) + len(value)}
                )
            text += value + '"' * text.endswith('"') + rng.choice(_ENDINGS)
    return {"text": text.upper() if rng.random() < 0.1 else text, "spans": spans}


def _generate_mention(rng: Random) -> tuple[str | None, str, list[str]]:
    """Return a PII type (None for a negative example), a possibly empty cue, and the values."""
    negative_cue = rng.choice(("", _generate_word(rng), rng.choice(NEGATIVE_CUES)))
    templates = rng.choice(
        (_UNAMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES, None)
    )
    if templates is None and rng.random() < 0.15:
        return None, rng.choice(CUES["secret"]), [_generate_word(rng)]
    if templates is None:
        return None, negative_cue, [_fill_template(rng.choice(_NON_PII_TEMPLATES), rng)]
    kind, template = rng.choice(
        [(kind, template) for kind in templates for template in templates[kind]]
    )
    cue = rng.choice(CUES[kind])
    value = _fill_template(template, rng)
    if templates is _UNAMBIGUOUS_TEMPLATES:
        values = [
            value,
            *(_fill_template(template, rng) for _ in range(rng.choice((0, 0, 1, 2)))),
        ]
        return (
            kind,
            rng.choice(("", cue)),
            [_with_check_digits(kind, raw_value) for raw_value in values],
        )
    if rng.random() < 0.4 or (kind == "card" and luhn_remainder(value) == 0):
        return kind, cue, [value]
    return None, negative_cue, [value]


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randrange(256)),
        "^": lambda: rng.choice("0123456789abcdef"),
        "*": lambda: rng.choice(string.ascii_letters + string.digits),
        "&": lambda: rng.choice(string.ascii_uppercase + string.digits),
        "~": lambda: _generate_word(rng),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return value[:-1] + str(-luhn_remainder(value[:-1] + "0") % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
