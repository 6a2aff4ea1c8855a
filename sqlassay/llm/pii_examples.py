"""Generate synthetic training examples for the PII model when no annotated text is available.

Values are randomly generated from the templates below and injected into corpus text. They are not real personal data.
"""

from __future__ import annotations

import itertools
import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.llm.documents import random_excerpt, text_or_empty, select_texts
from sqlassay.llm.pii_spans import Span, iban_checksum, passes_luhn
from sqlassay.llm.tasks import Columns, map_batches, transposed
from sqlassay.operators.ordering import with_global_row_number
from sqlassay.sources.workspace import materialize_to_parquet

# Number of examples needed to cover every value format in its context phrases, regardless of corpus size.
MIN_EXAMPLES = 12_000

# In a template, <d4> expands to four characters from alphabet d, and <d4-8> to between four and eight.
_ALPHABETS = {
    "d": string.digits,
    "n": "123456789",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "h": "0123456789abcdef",
    "k": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "t": string.ascii_letters + string.digits + "-_",
    "p": string.ascii_letters + string.digits + "!#$%&*",
}
_DATE_TEMPLATES = (
    *(
        "19<d2>-0<n1>-1<d1>",
        "200<d1>-1<d1>-2<d1>",
        "<n1>/<n1>/19<d2>",
        "2<d1>.0<n1>.19<d2>",
        "0<n1>/1<d1>/<d2>",
    ),
    *(
        "1<d1> March 19<d2>",
        "October <n1>, 19<d2>",
        "<n1>. Juli 200<d1>",
        "2<d1> de enero de 19<d2>",
        "4th May 19<d2>",
    ),
)
_BASE64_TEMPLATES = (
    "<b64>\n" * 2 + "<b22>==",
    "<b64>\n" * 5 + "<b44>",
    "<b70>\n" * 24 + "<b11>=",
    "<b64>\\n" * 3 + "<b8>",
)
_PASSWORD_NAMES = ("password", "passwd", "DB_PASSWORD", "Passwort")
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "api_key",
    "apikey",
    "SECRET_KEY",
    "Passwort",
)
_SETTING_NAMES = ("name", "title", "color", "mode", "path", "note", "status", "<l3-9>")
_ASSIGNMENT_TEMPLATES = ("={}", ": {}", ' = "{}"', "='{}'", '": "{}"')
# A number adjacent to other digits merges with them into one match, which then fails rule-based validation.
_NUMERIC_CONTEXTS = (
    "{}",
    "{}",
    "<n1-3> {}",
    "<n3>-<d4> {}",
    "{} <d9-12>",
    "{} <n2>.<n2>",
)


def _pem_templates(*labels: str) -> tuple[str, ...]:
    bodies = itertools.cycle(_BASE64_TEMPLATES[:3])
    label_footers = (
        (label, footer)
        for label in labels
        for footer in (f"\n-----END {label}-----", "")
    )
    return tuple(
        f"-----BEGIN {label}-----\n{next(bodies)}{footer}"
        for label, footer in label_footers
    )


# Each entry is (PII kind, context phrases, value formats). A kind of None marks a hard negative that resembles PII.
_INJECTION_TEMPLATES = (
    (
        "spelled_email",
        ("{}", "write to {}", "email: {}", "contact {}"),
        (
            "<l3-9> at <l3-9> dot com",
            "<l3-7>.<l3-7> AT <l4-9> DOT org",
            "<l3-9> [at] <l3-9> [dot] <l2-3>",
            "<l3-9>(at)<l3-9>.<l2-3>",
            "<l4-8><d2>[at]<l3-9>.net",
            "<l3-9> at <l3-9> dot co dot uk",
            "<l3-9> @ <l3-9>.com",
            "<l20-70> at <l3-50> dot org",
        ),
    ),
    (
        None,
        ("{}", "see {}"),
        (
            "<l3-9> at <l3-9>.<l2-3>",
            "<l3-9> at www.<l3-9>.com",
            "https://<l7>.org/<l3-9>/<d2-6>",
        ),
    ),
    (
        "phone_number",
        ("{}", "{}", "call {}", "phone: {}", "Tel. {}", "fax {}"),
        (
            "(<n3>) <d3>-<d4>",
            "<n3>-<d3>-<d4>",
            "<n3>.<d3>.<d4>",
            "0<n1> <d2> <d2> <d2> <d2>",
            "0<n2> <d4> <d4>",
        ),
    ),
    (
        "phone_number",
        (
            "call {}",
            "call me on {}",
            "phone: {}",
            "phone number is {}",
            "Telefon {}",
            "mobile {}",
        ),
        (
            "<n3>-<d4>",
            "<n1><d8-9>",
            "0<n2-4>/<d6-8>",
            "0<n2-4> <d6-8>",
            "<n3> <d3> <d3-4>",
        ),
    ),
    (
        "phone_number",
        _NUMERIC_CONTEXTS,
        ("+1 (<n3>) <d3>-<d4>", "+<n1-2> <n2-3> <d3-4> <d4>", "+1-<n3>-<d3>-<d4>"),
    ),
    (
        "card_number",
        (*_NUMERIC_CONTEXTS, "card {}"),
        ("<d16>", "<d13-19>", "<d4> <d4> <d4> <d4>", "3<d3>-<d6>-<d5>"),
    ),
    (None, _NUMERIC_CONTEXTS, ("<d13-19>", "<d16>", "<d4> <d4> <d4> <d4>")),
    ("national_id", ("{}", "SSN {}", "ssn: {}"), ("<n3>-<d2>-<d4>",)),
    (
        "national_id",
        (
            "SSN {}",
            "social security number {}",
            "passport no. {}",
            "passport: {}",
            "DNI {}",
            "taxpayer id {}",
        ),
        ("<d9>", "<n3> <d2> <d4>", "<u1-2><d7-8>", "<d8><u1>", "<u2><d6><u1>"),
    ),
    (
        None,
        (
            "{}",
            "{}",
            "order {}",
            "invoice no. {}",
            "ticket: {}",
            "part {}",
            "total {}",
            "pages {}",
        ),
        (
            "<d4-12>",
            "<u1-2><d6-9>",
            "<n1-3> <d3> <d3>",
            "19<d2>-20<d2>",
            "<n2-5>.<d2>",
            "<n2-3>-<n2-3>",
            "<d4>-<d4>-<d4>",
            "978-<d1>-<d3>-<d5>-<d1>",
            "<n3>.<n3>.<n2-3>.<n2-3>",
            "<u2><d12-20>",
        ),
    ),
    (
        "bank_account",
        ("{}", "IBAN {}", "account: {}"),
        ("DE<d18>", "GB<u4><d14>", "FR<d23>", "ES<d20>"),
    ),
    (
        "birth_date",
        (
            "born {}",
            "born on {}",
            "DOB: {}",
            "date of birth {}",
            "geboren am {}",
            "née le {}",
        ),
        _DATE_TEMPLATES,
    ),
    (
        None,
        ("{}", "{}", "published {}", "updated: {}", "on {}", "version {}"),
        (*_DATE_TEMPLATES, "<n1>.<n1-2>.<n2>"),
    ),
    (
        "device_address",
        ("{}", "{}", "MAC {}", "client {}", "address {}"),
        (
            ":".join(["<h2>"] * 6),
            "-".join(["<h2>"] * 6),
            "2001" + ":<h3-4>" * 7,
            "fe80::<h4>:<h4>",
            "2001:db8::<h4>",
        ),
    ),
    (
        None,
        ("{}", "at {}"),
        ("1<d1>:<d2>:<d2>", "<n1>:<n1>:<n1>", "<h8>-<h4>-<h4>-<h4>-<h12>"),
    ),
    (
        "secret",
        tuple(
            name + assignment
            for name in _SECRET_NAMES
            for assignment in _ASSIGNMENT_TEMPLATES
        ),
        ("<h12-64>", "<a8-48>", "<p8-16>", "<l5-9><d1-4>"),
    ),
    (
        "secret",
        ("Bearer {}", "token {}", "the key is {}"),
        ("<h24-64>", "<a20-48>", "<b100-900>"),
    ),
    (
        "secret",
        tuple(
            name + assignment
            for name in _PASSWORD_NAMES
            for assignment in _ASSIGNMENT_TEMPLATES
        ),
        ("<l6-14>",),
    ),
    (
        "secret",
        (
            "my password is {}",
            "the password was {}",
            'the passphrase is "{}"',
            "the secret is {}",
        ),
        ("<l4-8><d1-2><l4-8>", "<l5-9><d1-4>", "<p8-16>"),
    ),
    (
        "secret",
        (
            "Bearer {}",
            "Authorization: Bearer {}",
            "token={}",
            'api_key = "{}"',
            "password: {}",
            "token {}",
        ),
        (
            "<a12-40>.<a12-200>.<a12-86>",
            "<t20-300>.<t20-900>.<t43>",
            "<u2>.<t22>.<t43>",
            "<t24>.<t6>.<t27-38>",
        ),
    ),
    (
        "secret",
        ("{}", "Bearer {}", "session={}"),
        ("eyJ<t17-60>.eyJ<t20-400>.<t43-86>",),
    ),
    (
        "secret",
        ("{}", "key:\n{}", '"private_key": "{}"'),
        _pem_templates("PRIVATE KEY", "RSA PRIVATE KEY"),
    ),
    (
        None,
        ("{}", "key:\n{}", '"public_key": "{}"'),
        _pem_templates("PUBLIC KEY", "CERTIFICATE"),
    ),
    ("secret", ("private key:\n{}", "secret: {}", 'key = "{}"'), _BASE64_TEMPLATES),
    (
        None,
        ("{}", "image:\n{}", "checksum {}"),
        (*_BASE64_TEMPLATES, "<h40>\n<h40>\n<h40>"),
    ),
    # Keywords that usually precede a secret also appear in ordinary prose and code.
    (
        None,
        (
            "The key: {}",
            "Her secret: {}",
            "primary key: {}",
            "token: {}",
            "the key is {}",
            "the password is {}",
        ),
        (
            "<l6-14>",
            "<l6-14>",
            "<u1><l5-11>",
            "<l3-9>_<l2-8>",
            "<l4-8>-<l4-8>",
            "<l3-7><u1><l3-7>",
        ),
    ),
    (
        None,
        (
            "token = {}",
            "key = {}",
            "key={}",
            "secret = {}",
            "password = {}",
            "api_key={}",
        ),
        (
            "<l4-9>.<l3-8>(<l1-6>)",
            "<l3-6>_<l4-8>()",
            "self.<l3-8>_<l3-8>",
            "<l4-8>[<l1-6>]",
            "<l12-20>.<l12-20>",
        ),
    ),
    (
        None,
        ("{}", "import {}"),
        ("<l12-18>.<l12-18>.org", "<l12-14>.<u1><l6-9><u1><l6-9><d1>", "<h32>.<h16>"),
    ),
    (
        "secret",
        ("{}",),
        (
            "AKIA<k16>",
            "ASIA<u16>",
            "AIza<a35>",
            "ghp_<a36>",
            "sk-<a32-48>",
            "xoxb-<d11>-<a24>",
        ),
    ),
    (
        None,
        ("{}", "commit {}", "sha1: {}", "checksum={}", "build {}"),
        ("<h32>", "<h40>", "<h64>"),
    ),
    (
        None,
        ("{}",),
        (
            "A<u19>",
            "<l6-10>_<l6-10>_v<d1-2>",
            "<l4-8>-<l4-8>-<l4-8>-20<d2>",
            "<l3-8>/<l5-9>/<l6><d1>",
        ),
    ),
    (
        None,
        tuple(
            name + assignment
            for name in _SETTING_NAMES
            for assignment in _ASSIGNMENT_TEMPLATES
        ),
        (
            "<l6-14>",
            "<u1><l5-11>",
            "/<l3-6>/<l3-9>",
            "<d6-8>",
            "<l4-8>_<l3-6>",
            "<l5-9><d1-2>",
        ),
    ),
)


def generate_synthetic_examples(
    docs: DataFrame, count: int | None = None, *, excerpt_chars: int = 120
) -> DataFrame:
    """Generate short rows of ``text`` with labelled PII ``spans``, in the schema that ``train_pii_model`` expects.

    Documents are used round-robin to produce ``count`` rows, each with one value injected at a random position. By
    default every document is used and at least ``MIN_EXAMPLES`` rows are generated. Span features only depend on local
    context, so each row uses an excerpt of ``excerpt_chars`` characters, with any words that could be PII removed.
    Null text is treated as empty. If ``docs`` is empty, values are generated without surrounding document text.
    """
    require(excerpt_chars > 0, "excerpt_chars must be positive.")
    spark = docs.sparkSession
    excerpts = materialize_to_parquet(
        select_texts(docs).select("doc_id", random_excerpt(excerpt_chars).alias("text"))
    )
    excerpts, num_excerpts = with_global_row_number(excerpts, "doc_id", "text")
    seeds = spark.range(max(num_excerpts, MIN_EXAMPLES) if count is None else count)
    seeded_excerpts = seeds.withColumn(
        "position", F.col("id") % max(num_excerpts, 1) + 1
    ).join(excerpts, "position", "left")

    def inject_values(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rngs = map(random.Random, batch["id"].to_pylist())
            yield transposed(
                list(map(_generate_example, rngs, batch["text"].to_pylist())), 2
            )

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    # Materialize so that no task runs two Python operators, which would leave a second Python worker on the executor.
    return materialize_to_parquet(
        map_batches(
            seeded_excerpts.select("id", text_or_empty().alias("text")),
            inject_values,
            schema,
        )
    )


def _generate_example(draw: random.Random, context: str) -> tuple[str, list[Span]]:
    kind, phrases, formats = draw.choices(
        _INJECTION_TEMPLATES,
        [len(formats) + 2 for _, _, formats in _INJECTION_TEMPLATES],
    )[0]

    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            draw.choices(
                _ALPHABETS[match[1]],
                k=draw.randint(int(match[2]), int(match[3] or match[2])),
            )
        )

    phrase, value = (
        re.sub(r"<(\w)(\d+)-?(\d*)>", expand_placeholder, draw.choice(templates))
        for templates in (phrases, formats)
    )
    if kind == "bank_account":
        value = f"{value[:2]}{98 - iban_checksum(value[:2] + '00' + value[2:]):02d}{value[2:]}"
        value = draw.choice(["", " "]).join(re.findall(".{1,4}", value))
    elif re.fullmatch(r"[\d -]{13,}", value):
        candidates = (
            value[:-1] + check_digit for check_digit in draw.sample(string.digits, 10)
        )
        value = next(
            number
            for number in candidates
            if passes_luhn(re.sub(r"\D", "", number)) == (kind == "card_number")
        )
    words = [word for word in context.split() if word.strip(".,").isalpha()]
    insert_index = draw.randint(0, len(words))
    prefix, suffix = phrase.split("{}")
    before = " ".join([*words[:insert_index], prefix])
    after = " ".join([suffix + draw.choice(["", "", ".", ","]), *words[insert_index:]])
    return before + value + after, (
        [Span(kind, len(before), len(before) + len(value))] if kind else []
    )
