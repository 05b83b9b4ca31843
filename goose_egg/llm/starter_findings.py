"""Synthetic labelled findings that train the secret scanner's default random forest when a corpus has no labels.

Each generated line contains one value: either a credential derived from a hash or a non-secret that resembles
one. For a model that fits your corpus better, label the findings of an initial scan and train on those.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    initcap,
    left,
    lit,
    lower,
    md5,
    pmod,
    printf,
    regexp_replace,
    repeat,
    sha2,
    substr,
    substring,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from goose_egg.llm import secrets

CREDENTIAL_TEMPLATES = [
    'api_key = "%s"',
    "token: %s",
    'auth_token = "%s"',
    "export SECRET=%s",
    '"client_secret": "%s",',
    "password='%s'",
    "Authorization: Bearer %s",
]
NON_SECRET_TEMPLATES = [
    "commit %s",
    'checksum = "%s"',
    "sha256: %s",
    "request_id=%s",
    '"etag": "%s",',
    "order no. %s",
]
NEUTRAL_TEMPLATES = [
    "%s",
    "as in %s, and so on",
    "see %s for more",
    'name = "%s"',
    "value: %s",
]
URL_TEMPLATES = [
    "mysql://admin:%s@db.example.org/shop",
    "url = https://ci:%s@example.org:8443",
]
SAMPLE_PATHS = [
    "src/app.py",
    "config/settings.yml",
    ".env",
    "docs/guide.md",
    "tests/test_api.py",
    "yarn.lock",
    "blog",
    "web",
]


def generate_synthetic_findings(
    spark: SparkSession, num_lines: int = 12_000
) -> DataFrame:
    """Return the secret candidates found in ``num_lines`` synthetic lines, labelled with ``is_secret``."""
    hex_token = left(
        sha2(col("id").cast("string"), 256), _choose_by_hash([32, 40, 64], "length")
    )
    hex_token = when(
        _choose_by_hash([0, 1, 2, 3], "case") == 0, upper(hex_token)
    ).otherwise(hex_token)
    random_chars = translate(
        base64(unhex(sha2(col("id").cast("string"), 384))), "+/", ""
    )
    provider_token = _choose_by_hash(
        [
            concat(lit("ghp_"), substring(random_chars, 1, 36)),
            concat(lit("sk_live_"), substring(random_chars, 1, 24)),
            concat(lit("AKIA"), upper(substring(random_chars, 1, 16))),
        ],
        "issuer",
    )
    password_parts = [
        substr(random_chars, lit(start), _choose_by_hash([3, 4, 5, 7], f"from {start}"))
        for start in (1, 9)
    ]
    password = concat(
        password_parts[0],
        _choose_by_hash(["!", "#", "%", "$7*", "_4&"], "mark"),
        password_parts[1],
    )
    words = [_choose_by_hash(secrets.DICTIONARY, f"word {i}") for i in range(4)]
    camel_case = concat(words[0], *map(initcap, words[1:]))
    identifier = _choose_by_hash(
        [camel_case, concat_ws("/", *words, lit("v2"))], "style"
    )
    placeholder = _choose_by_hash(
        [
            concat_ws("_", lit("your"), words[0], lit("key_here")),
            repeat(
                _choose_by_hash(list("x0*X"), "filler"),
                _choose_by_hash([12, 20, 32, 40], "width"),
            ),
            upper(format_string("${%s_%s}", *words[:2])),
            concat_ws(".", *words[:3]),
        ],
        "style",
    )
    numeric_id = left(
        F.abs(xxhash64("id")).cast("string"), _choose_by_hash([16, 17, 18], "length")
    )
    uuid = regexp_replace(
        md5(col("id").cast("string")), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    short_value = _choose_by_hash(
        [
            words[0],
            initcap(words[1]),
            left(numeric_id, _choose_by_hash([1, 2, 4, 6], "digits")),
            "true",
        ],
        "style",
    )
    random_word = lower(
        left(
            regexp_replace(random_chars, "[0-9]", ""),
            _choose_by_hash([2, 4, 7, 11], "length"),
        )
    )
    cases = [
        (
            True,
            URL_TEMPLATES,
            _choose_by_hash([password, left(random_chars, lit(14))], "style"),
        ),
        (
            False,
            URL_TEMPLATES,
            _choose_by_hash([placeholder, "password", "pass", "secret"], "word"),
        ),
        (False, CREDENTIAL_TEMPLATES[:-1] + NEUTRAL_TEMPLATES, short_value),
        (False, ["note: %s", "name=%s", 'title = "%s and more"'], random_word),
        (True, CREDENTIAL_TEMPLATES, hex_token),
        (
            True,
            CREDENTIAL_TEMPLATES,
            left(random_chars, _choose_by_hash([24, 32, 40], "length")),
        ),
        (True, CREDENTIAL_TEMPLATES[:-1], password),
        (True, CREDENTIAL_TEMPLATES + NEUTRAL_TEMPLATES, provider_token),
        (False, NON_SECRET_TEMPLATES + NEUTRAL_TEMPLATES, hex_token),
        (
            False,
            NON_SECRET_TEMPLATES + NEUTRAL_TEMPLATES,
            _choose_by_hash([numeric_id, uuid], "style"),
        ),
        (False, NON_SECRET_TEMPLATES, substring(random_chars, 1, 44)),
        (False, CREDENTIAL_TEMPLATES + NEUTRAL_TEMPLATES, identifier),
        (False, CREDENTIAL_TEMPLATES, placeholder),
    ]
    lines = [
        printf(_choose_by_hash(templates, "line"), value)
        for _, templates, value in cases
    ]
    # The id modulo the number of cases selects both the line and the label of the candidates found in it.
    text = get(array(*lines), (col("id") % len(cases)).cast("int"))
    docs_df = spark.range(num_lines).select(
        col("id").alias("doc_id"), text.alias("text"), "id"
    )
    label = get(
        lit([is_secret for is_secret, _, _ in cases]),
        (col("doc_id") % len(cases)).cast("int"),
    )
    candidates_df = secrets.find_candidates(
        docs_df, _choose_by_hash(SAMPLE_PATHS, "path")
    )
    return candidates_df.withColumn("is_secret", label & (col("value") != "Bearer"))


def _choose_by_hash(choices: list, salt: str) -> Column:
    return get(array(*map(lit, choices)), pmod(F.hash("id", lit(salt)), len(choices)))
