"""Candidate span generation and feature extraction for PII detection.

All patterns are possessive and start at a boundary, so they run in linear time and constant stack
space on texts of any length.
"""

from dataclasses import dataclass

from chartwatch.llm.expressions import let, literal, running_sum

_CONTEXT_CHARS = 32


def _rlike_sql(text: str, pattern: str) -> str:
    return f"({text} RLIKE {literal(pattern)})"


def _keep_chars_sql(char_class: str) -> str:
    return f"regexp_replace(c.value, '[^{char_class}]', '')"


_N_DIGITS_SQL = f"length({_keep_chars_sql('0-9')})"
_LUHN_CHECK_SQL = f"""aggregate(
    transform(regexp_extract_all(reverse(right({_keep_chars_sql("0-9")}, 19)), '[0-9]', 0),
        (digit, place) -> int(digit) + place % 2 * (int(digit) - if(digit > '4', 9, 0))),
    0, (total, term) -> total + term) % 10 = 0"""
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates the leftmost non-overlapping matches of a pattern that pass the SQL predicate ``check``.

    ``needs`` is a cheap prefilter pattern: texts that do not match it cannot match ``pattern``.
    """

    kind: str
    pattern: str
    needs: str = "[0-9]"
    check: str = "true"

    def candidates(self, text: str, generator_id: int) -> str:
        """Return SQL for an array of ``generator, kind, start, end, value, before, after`` structs."""
        pattern = literal(self.pattern)
        matches = f"regexp_extract_all({text}, {pattern}, 0)"
        spans = let(
            f"""transform(hits, (hit, i) -> struct(
                {generator_id} AS generator, '{self.kind}' AS kind, ends[i] - length(hit) AS start,
                ends[i] AS end, hit AS value, lower(right(gaps[i], {_CONTEXT_CHARS})) AS before,
                lower(left(gaps[i + 1], {_CONTEXT_CHARS})) AS after))""",
            gaps=f"split({text}, {pattern}, -1)",
            ends=running_sum(
                "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))"
            ),
        )
        return let(
            f"if(size(hits) = 0, array(), filter({spans}, c -> {self.check}))",
            hits=f"if({_rlike_sql(text, self.needs)}, {matches}, array())",
        )


# Formats that are treated as PII regardless of context.
HIGH_CONFIDENCE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        check=_rlike_sql("c.value", rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        check=f"{_N_DIGITS_SQL} IN (16, 17, 18, 19) AND {_LUHN_CHECK_SQL}",
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=f"{_N_DIGITS_SQL} >= 8 AND {_N_DIGITS_SQL} <= 15",
    ),
)

# Ambiguous formats that match PII but also dates, amounts, checksums and ordinary words.
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
AMBIGUOUS_GENERATORS = (
    CandidateGenerator("secret", r"""(?<=[=:] ?["']?)[^\s"'=:,;]{6,}+""", needs="[=:]"),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9]|[A-Z]{20})[\w+/-]{16,}+={0,2}",
        needs="[0-9]|[A-Z]{20}",
    ),
    CandidateGenerator("number", r"(?<![\w.+-])[(+]?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+"),
    CandidateGenerator(
        "account", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "mailbox",
        rf"(?i)(?<![\w.-])[\w.-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        needs=r"(?i)[ \[(]dot[ \])]",
    ),
    CandidateGenerator(
        "device",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+\b",
        needs=":",
    ),
    CandidateGenerator("address", r"\b[0-9]{1,5}+(?: [A-Z][a-z]++){2,4}+"),
)

# Context keywords that typically precede PII, and those that precede false positives.
_PII_CONTEXT_PATTERN = (
    "password|passwd|pwd|secret|token|key|bearer|phone|tel|mobile|fax|call|ssn|security|passport"
    "|card|iban|account|mail|contact|write|mac|address|lives|ship"
)
_NON_PII_CONTEXT_PATTERN = (
    "order|invoice|isbn|doi|version|build|commit|sha|sha256|md5|checksum|ticket|serial|sku|part"
    "|total|price|population|date|page|chapter"
)

FEATURES = {
    **{
        f"generator_{index}": f"c.generator = {index}"
        for index in range(len(AMBIGUOUS_GENERATORS))
    },
    "length": "least(length(c.value), 64)",
    "digits": f"least({_N_DIGITS_SQL}, 24)",
    "capitals": f"least(length({_keep_chars_sql('A-Z')}), 24)",
    "small_letters": f"least(length({_keep_chars_sql('a-z')}), 24)",
    "digit_groups": "least(regexp_count(c.value, '[0-9]+'), 8)",
    "first_group": "least(length(regexp_extract(c.value, '[0-9]+', 0)), 20)",
    "last_group": "least(length(regexp_extract(reverse(c.value), '[0-9]+', 0)), 20)",
    "has_bracket_or_plus": _rlike_sql("c.value", "^[(+]"),
    "has_slash": _rlike_sql("c.value", "/"),
    "passes_luhn": f"{_N_DIGITS_SQL} >= 13 AND {_LUHN_CHECK_SQL}",
    "has_key_prefix": _rlike_sql(
        "c.value", "^(?:AKIA|ASIA|AIza|gh[pos]_|sk[-_]|xox[bp]-)"
    ),
    "has_street": _rlike_sql(
        "c.value", r" (?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard)\b"
    ),
    "after_private_cue": _rlike_sql(
        "c.before", rf"(?<![a-z])(?:{_PII_CONTEXT_PATTERN})\b.{{0,14}}$"
    ),
    "after_public_cue": _rlike_sql(
        "c.before", rf"(?<![a-z])(?:{_NON_PII_CONTEXT_PATTERN})\b.{{0,10}}$"
    ),
    "is_assigned": _rlike_sql("c.before", r"""[=:] ?["']?$"""),
    "is_quoted": _rlike_sql("c.after", r"""^["']"""),
    "before_unit": _rlike_sql(
        "c.after", r"^ ?(?:%|(?:usd|eur|km|kg|bytes|people|views)\b)"
    ),
}


def candidates_sql(text: str, generators: tuple[CandidateGenerator, ...]) -> str:
    """Return SQL that concatenates the candidates from all generators. Candidates may overlap."""
    arrays = (
        generator.candidates(text, index) for index, generator in enumerate(generators)
    )
    return f"concat({', '.join(arrays)})"


def feature_vector_sql() -> str:
    """Return SQL for the `FEATURES` of candidate ``c`` as an array of small integers."""
    return f"array({', '.join(f'int({feature})' for feature in FEATURES.values())})"
