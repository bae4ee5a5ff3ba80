"""Synthetic labelled sentences for training a detector when no annotated data is available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.llm.expressions import literal

# Each placeholder in a value format is replaced by one random character from its alphabet.
_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "&": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "*": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
}

# Each example spec is a tuple of (whether the value is PII, context templates, value formats).
_NEUTRAL_CONTEXTS = (
    "and {} of the",
    "{} was there",
    "so it is {}. The",
    "see {}, or",
    'the "{}" and',
)
_CREDENTIAL_CONTEXTS = (
    "password={} and",
    'token = "{}" in',
    "api_key: {} for",
    "secret='{}' to",
    "pwd: {}",
)
_PHONE_CONTEXTS = (
    "phone: {} or",
    "call {} today",
    "tel. {}, daily",
    "my mobile is {} now",
    "fax {} or",
)
_NON_PII_NUMBER_CONTEXTS = (
    "order {} was",
    "invoice no. {} is",
    "serial: {} and",
    "ticket #{} has",
    "{} people",
)
_EXAMPLE_SPECS = (
    (
        True,
        _CREDENTIAL_CONTEXTS,
        ("%" * 12, "%" * 18, "%" * 40, "*" * 10, "*" * 32, "~~~~~~##", "^~~~~~~~~"),
    ),
    (
        True,
        _NEUTRAL_CONTEXTS + _CREDENTIAL_CONTEXTS,
        ("AKIA" + "&" * 16, "AKIA" + "^" * 16, "ghp_" + "*" * 36),
    ),
    (
        True,
        ("Bearer {} is", "the access token {} has", "use key {} to"),
        ("*" * 24, "%" * 32),
    ),
    (
        True,
        _NEUTRAL_CONTEXTS + _PHONE_CONTEXTS,
        ("(###) ###-####", "###-###-####", "###.###.####", "###-##-####"),
    ),
    (
        True,
        _NEUTRAL_CONTEXTS,
        ("+# (###) ###-#### " + "#" * 16, "+# (###) ###-#### ##.###.#.##"),
    ),
    (True, _NEUTRAL_CONTEXTS, ("#" * 16 + " " + "#" * 16, "#" * 16 + " ###.##.#.###")),
    (
        True,
        _PHONE_CONTEXTS,
        ("##########", "0### ######", "0# ## ## ## ##", "###-####", "0##/#######"),
    ),
    (
        True,
        ("ssn {} and", "passport no. {} is", "account number {} at"),
        ("#########", "#" * 12),
    ),
    (
        True,
        ("card {} expires", "card number: {} and"),
        ("37## ###### #####", "4" + "#" * 12),
    ),
    (
        True,
        _NEUTRAL_CONTEXTS + ("IBAN: {} at",),
        ("DE## #### #### #### #### ##", "GB##^^^^" + "#" * 14),
    ),
    (
        True,
        _NEUTRAL_CONTEXTS + ("write to {} or",),
        ("~~~~ [at] ~~~~~ [dot] com", "~~~.~~~ at ~~~~ dot org"),
    ),
    (
        True,
        _NEUTRAL_CONTEXTS + ("mac {} is",),
        ("%%:%%:%%:%%:%%:%%", "2001:db8::%%%%:%%%%", "fe80::%%:%%%%"),
    ),
    (
        True,
        _NEUTRAL_CONTEXTS + ("lives at {} in",),
        ("### ^~~~~ Street", "## ^~~ ^~~~ Avenue", "# ^~~~~ Road"),
    ),
    (
        False,
        ("mode={} and", 'title = "{}" in', "Note: {} is"),
        ("~" * 7, "^" + "~" * 10),
    ),
    (
        False,
        ("width={} and", "size: {} bytes", 'id = "{}" in'),
        ("######", "~~~~~-##", "%" * 8),
    ),
    (
        False,
        ("see https:{} for", "at http:{} and"),
        ("//~~~~~~.org/~~~~", "//~~~~.com/20##/~~~~~"),
    ),
    (
        False,
        _NEUTRAL_CONTEXTS + ("commit {} in", "sha256: {} of", "md5={} to"),
        ("%" * 32, "%" * 40, "%" * 64),
    ),
    (
        False,
        _NEUTRAL_CONTEXTS + ("THE {}!! OF",),
        ("^" * 20, "^" * 23, "^" * 28, "~~~~~~-20##-~~~~~~~~_v#"),
    ),
    (
        False,
        _NEUTRAL_CONTEXTS + ("date: {} at",),
        ("20##-0#-1#", "1#.0#.19##", "0#/2#/20##", "19##-20##"),
    ),
    (
        False,
        _NEUTRAL_CONTEXTS + _NON_PII_NUMBER_CONTEXTS,
        ("#" * 7, "#" * 9, "#" * 10, "#" * 13, "#" * 16, "# ### ###"),
    ),
    (
        False,
        _NEUTRAL_CONTEXTS + ("ISBN {} and",),
        ("978-#-####-####-#", "#### #### #### ####", "## ## ## ##"),
    ),
    (
        False,
        _NEUTRAL_CONTEXTS + ("version {} is",),
        ("##.#.#####.###", "9##.###.###.###", "###.######"),
    ),
    (
        False,
        _NEUTRAL_CONTEXTS + ("part {} fits", "sku: {} is"),
        ("^^##^^^^####", "^^## #### ####"),
    ),
    (
        False,
        _NEUTRAL_CONTEXTS + ("at {} on",),
        ("1#:3#:4#", "#:0#:1#", "20##-0#-1# 1#:3#:4#"),
    ),
    (
        False,
        _NEUTRAL_CONTEXTS + ("in {} was", "chapter {} and"),
        ("19## ^~~~~ ^~~~~~", "# ^~~~ ^~~~~~ ^~~~"),
    ),
)


def generate_seed_examples(
    spark: SparkSession, n_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and PII ``spans``, including hard negatives with no spans."""

    def string_array_sql(values) -> str:
        return f"array({', '.join(map(literal, values))})"

    def hash_sql(*salt: object) -> str:
        return f"xxhash64({seed}, id, {', '.join(map(str, salt))})"

    def random_choice_sql(options: str, salt: int) -> str:
        return f"{options}[pmod({hash_sql(salt)}, size({options}))]"

    spec_structs = ", ".join(
        f"struct({is_pii} AS personal, {string_array_sql(contexts)} AS frames, {string_array_sql(formats)} AS shapes)"
        for is_pii, contexts, formats in _EXAMPLE_SPECS
    )
    alphabets = f"map_from_arrays({string_array_sql(_ALPHABETS)}, {string_array_sql(_ALPHABETS.values())})"
    char_options = f"transform(split({random_choice_sql('shapes', 1)}, ''), sign -> nvl({alphabets}[sign], sign))"
    random_char = (
        f"substring(letters, int(pmod({hash_sql(2, 'i')}, length(letters))) + 1, 1)"
    )
    example_ids = spark.range(n_examples, numPartitions=1)
    with_specs = example_ids.selectExpr(
        "id", f"inline(array(array({spec_structs})[id % {len(_EXAMPLE_SPECS)}]))"
    )
    with_values = with_specs.select(
        "personal",
        F.expr(
            f"array_join(transform({char_options}, (letters, i) -> {random_char}), '') AS value"
        ),
        F.split(F.expr(random_choice_sql("frames", 0)), r"\{}").alias("frame"),
    )
    span = "struct(length(frame[0]) AS start, length(frame[0]) + length(value) AS end)"
    return with_values.selectExpr(
        "concat(frame[0], value, frame[1]) AS text",
        f"if(personal, array({span}), array()) AS spans",
    )
