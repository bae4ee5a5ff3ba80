"""Spark SQL expression builders that process long arrays and strings in near-linear time."""


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(body: str, **bindings: str) -> str:
    """Return SQL that evaluates ``body`` with named bindings, which may reference earlier ones.

    Each binding is evaluated once. If it were a column, the optimizer could inline it into a lambda
    function and recompute it for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def running_sum(array_sql: str) -> str:
    """Return SQL for the inclusive cumulative sum of an array."""
    return _scan(array_sql, "_own + {}")


def running_max(array_sql: str) -> str:
    """Return SQL for the inclusive cumulative maximum of an array."""
    return _scan(array_sql, "greatest(_own, {})")


def extract_spans(text: str, spans: str) -> str:
    """Return SQL that extracts each span's substring, from ``start`` to ``end`` in code points.

    `substring` scans a string from the beginning, so the text is sliced as UTF-32 instead. Each
    slice is prefixed with a byte order mark so the decoder keeps any that belongs to the text.
    """
    slice_sql = "substring(_wide, 4 * _span.start + 1, 4 * (_span.end - _span.start))"
    decoded_sql = f"decode(concat(X'0000FEFF', {slice_sql}), 'UTF-32')"
    return let(
        f"transform({spans}, _span -> {decoded_sql})", _wide=f"encode({text}, 'UTF-32')"
    )


def _scan(array_sql: str, combine_template: str) -> str:
    """Build a prefix scan with doubling strides. Appending to an accumulator would be quadratic."""
    strides_sql = (
        "transform(sequence(0, int(log2(size(_numbers) + 1))), _k -> shiftleft(1, _k))"
    )
    combined_sql = combine_template.format("_so_far[_at - _stride]")
    step_sql = (
        f"transform(_so_far, (_own, _at) -> if(_at < _stride, _own, {combined_sql}))"
    )
    return let(
        f"aggregate({strides_sql}, _numbers, (_so_far, _stride) -> {step_sql})",
        _numbers=array_sql,
    )
