"""Format conversations as training texts with a loss mask, using only native Spark expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwatch.llm.expressions import let, literal, running_sum, extract_spans
from chartwatch.operators.lookup import lookup_join
from chartwatch.operators.ordering import number_rows
from chartwatch.session import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit turns: ``{opener}role{body}text{more}text{closer}``.

    Consecutive turns with the same role share a header and are separated by ``more``, so they can
    be parsed back. Inside roles and texts, a backslash follows the first character of every marker
    and ``reserved`` string, and backslashes are doubled, so input cannot inject a control string.
    """

    opener: str = "<|turn|>"
    body: str = "<|text|>"
    more: str = "<|more|>"
    closer: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        pattern = r"[<\[][^<>\[\]\\]+[>\]]"
        if not all(re.fullmatch(pattern, control) for control in self.controls):
            raise ValueError(
                "a control string is a name without backslashes, in <> or []"
            )
        if len(set(self.controls)) < len(self.controls):
            raise ValueError("control strings must differ")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opener, self.body, self.more, self.closer, *self.reserved

    def escaped(self, text_sql: str) -> str:
        """Return SQL that escapes control strings and backslashes in a string expression."""
        pattern = rf"\\|(?={'|'.join(map(re.escape, self.controls))})."
        return f"regexp_replace({text_sql}, {literal(pattern)}, {literal(r'$0\\')})"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    max_turns: int = 10_000,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, part, n_parts, text, loss_spans``.

    The spans, in code points, cover exactly the texts of ``trained_role``. Each conversation
    produces one row, unless it exceeds ``max_turns``, in which case it is split into independently
    formatted parts numbered from 0.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role, then text. Duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    parts = _split_conversations(turns, max_turns).groupBy("conv_id", "part", "n_parts")
    collected_df = parts.agg(F.expr("sort_array(collect_list(turn)) AS given"))
    role_sql = template.escaped("t.role")
    text_sql = template.escaped("t.text")
    chat_sql = let(
        f"struct({_render_turns_sql(template)} AS text, {_spans(template, trained_role)} AS loss_spans)",
        turns=f"""transform(given, (t, i) -> struct(
            {role_sql} AS role, {text_sql} AS text, NOT t.role <=> get(given, i - 1).role AS opens))""",
    )
    return collected_df.selectExpr(
        "conv_id", "part", "n_parts", f"inline(array({chat_sql}))"
    )


def parse_turns(
    text_col: str = "text", template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse a formatted column back into the original ``role`` and ``text`` of each turn."""
    opener, body, separator, closer = (
        literal(re.escape(marker)) for marker in template.controls[:4]
    )
    turn_sql = (
        f"struct({_unescape_sql('halves[0]')} AS role, {_unescape_sql('said')} AS text)"
    )
    turns_sql = let(
        f"transform(split(halves[1], {separator}), said -> {turn_sql})",
        halves=f"split(regexp_replace(merged, {opener}, ''), {body})",
    )
    merged_turns_sql = f"filter(split({text_col}, {closer}), merged -> merged != '')"
    return F.expr(f"flatten(transform({merged_turns_sql}, merged -> {turns_sql}))")


def extract_loss_text(text_col: str = "text", spans_col: str = "loss_spans") -> Column:
    """Concatenate and unescape the text covered by a formatted column's loss mask."""
    return F.expr(
        _unescape_sql(f"array_join({extract_spans(text_col, spans_col)}, '')")
    )


def _split_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return each ``turn`` as a sortable struct with its part. Only long chats need row numbers."""
    turn_sql = "struct(turn IS NULL, turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    keyed_df = turns.selectExpr(
        "conv_id", "struct(conv_id) AS chat", f"{turn_sql} AS turn"
    )
    single_part_exprs = "conv_id", "turn", "0L AS part", "1L AS n_parts"
    oversized_df = materialize(
        keyed_df.groupBy("chat")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > max_turns)
    )
    if oversized_df.isEmpty():
        return keyed_df.selectExpr(*single_part_exprs)
    joined_df = lookup_join(
        keyed_df, oversized_df, ["chat"], f"pmod(xxhash64(turn), {1 << 22})"
    )
    split_df = number_rows(
        joined_df.where("n IS NOT NULL"), ["chat"], ["turn"]
    ).selectExpr(
        "conv_id", "turn", f"position DIV {max_turns}", f"ceil(n / {max_turns})"
    )
    return joined_df.where("n IS NULL").selectExpr(*single_part_exprs).union(split_df)


def _render_turns_sql(template: ChatTemplate) -> str:
    """Return SQL that merges consecutive turns with the same role and concatenates the results."""
    opener, body, separator, closer = map(literal, template.controls[:4])
    run_indices_sql = "sequence(head, coalesce(get(heads, k + 1), size(turns)) - 1)"
    texts_sql = (
        f"array_join(transform({run_indices_sql}, i -> turns[i].text), {separator})"
    )
    merged_sql = f"concat({opener}, turns[head].role, {body}, {texts_sql}, {closer})"
    run_starts_sql = "filter(sequence(0, size(turns) - 1), i -> turns[i].opens)"
    return let(
        f"array_join(transform(heads, (head, k) -> {merged_sql}), '')",
        heads=run_starts_sql,
    )


def _spans(template: ChatTemplate, trained_role: str) -> str:
    opener_len, body_len, separator_len, closer_len = map(len, template.controls[:4])
    prefix_len_sql = f"if(t.opens, if(i > 0, {closer_len}, 0) + {opener_len + body_len} + length(t.role), {separator_len})"
    return let(
        """transform(filter(sequence(0, size(turns) - 1), i -> turns[i].role = trained),
            i -> struct(ends[i] - length(turns[i].text) AS start, ends[i] AS end))""",
        ends=running_sum(
            f"transform(turns, (t, i) -> {prefix_len_sql} + length(t.text))"
        ),
        trained=template.escaped(literal(trained_role)),
    )


def _unescape_sql(text_sql: str) -> str:
    return f"regexp_replace({text_sql}, {literal(r'(?s)\\(.)')}, '$1')"
