"""Secret detection and redaction using known patterns and the compressibility of strings near sensitive keywords."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    regexp_extract_all,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from churnhouse.llm.frames import text_or_empty

# Patterns reported regardless of compressibility. Each has a single capture group for the secret value.
SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
_MIN_SECRET_LENGTH = 6
MASK = "[REDACTED]"

# Keywords and key prefixes that mark a string's context as sensitive.
_SENSITIVE_KEYWORDS = re.compile(
    r"auth(?!or(?!iz))|bearer|cookie|credential|key|passphrase|passw|private|pwd|secret|session|signature|token"
    r"|\b(?:gh[opsu]_|sk[-_]|xox[abps]-)",
    re.ASCII | re.IGNORECASE,
)
# Common identifiers and placeholders from code and config files that would otherwise score as novel in prose.
_DEFAULT_IDENTIFIERS = """
    0123456789 ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz AccessToken application/json Authentication
    Authorization Certificate Configuration Connection Credentials Default Encryption Environment Exception Factory
    getProperty Handler Manager os.environ Password Placeholder PrivateKey process.env Provider PublicKey RefreshToken
    Request Response Service Session Settings Signature System.getenv YOUR_API_KEY_HERE
""".split()

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_CANDIDATE = re.compile(_TOKEN_CHAR + "{16,}={0,2}")
# A literal or escaped line break in a wrapped string, with any surrounding indentation, quotes and comment markers.
_LINE_BREAK = r"""[\x20\t"'+,]*+(?:(?:\\?[\r\n]|\\++[rn])(?:[\x20\t"',#>*]|(?:\+|//)(?=[\s"']))*+)++"""
# The next segment of a dotted or wrapped string. Excludes assignment targets and the first word of a line of prose.
_CONTINUATION = re.compile(
    rf"""
    (?: \.\.? | \.?{_LINE_BREAK}\.? | \x20(?={_TOKEN_CHAR}{{64}}|{_TOKEN_CHAR}++=*+\x20-----END) ) (?!-----(?:BEGIN|END))
    ( {_TOKEN_CHAR}{{16,}}+ ={{0,2}}+ (?!["']?\w)
    | {_TOKEN_CHAR}++ ={{0,2}}+ (?= \.\S | [<\\] | ["'](?!\w) | [\x20\t.,;]*+(?:[\r\n]|\Z|-----END) ) )
    """,
    re.ASCII | re.VERBOSE,
)
# Padded Base64. Excludes an all-uppercase or all-lowercase word followed by one `=`, which is likely a config key.
_PADDED_BASE64 = re.compile(r"(?![A-Z]+=$|[a-z]+=$)[A-Za-z0-9+/]+==?")
_PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]++)-----.*?(?=-----(?:BEGIN|END) |\Z)", re.DOTALL
)
_PEM_END = re.compile(rf"(?:{_LINE_BREAK}|\x20)-----END ")
# Generated strings mix letters with digits or change case mid-string; words and plain numbers do not.
_MIXED_CHAR_CLASSES = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]")
_IDENTIFIER = r"\b[A-Za-z][a-z]{1,20}+(?:_[a-z]{2,20}+|[A-Z][a-z]{2,20}+){1,8}+\b"
_KEYWORD_WINDOW = 48
_CONTEXT_WINDOW = 1024
_COMPRESSION_LEVEL = 15
_SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint, value_start bigint, novelty double>>"


def find_common_identifiers(docs_df: DataFrame, top_n: int = 2000) -> list[str]:
    """Return the `top_n` snake-case and camel-case identifiers by document frequency across the full corpus.

    Identifiers must appear in at least two documents and consist of word-like parts, which excludes widely copied keys.
    """
    names_df = docs_df.select(
        explode(
            array_distinct(regexp_extract_all(text_or_empty(), lit(_IDENTIFIER), 0))
        )
    )
    counts_df = names_df.toDF("name").groupBy("name").count().where("count > 1")
    return [row.name for row in counts_df.orderBy(desc("count"), "name").take(top_n)]


def scan_secrets(
    docs_df: DataFrame, identifiers: Sequence[str] = (), *, min_novelty: float = 0.7
) -> DataFrame:
    """Detect secrets in each document.

    A string's novelty is the increase in compressed size, in bytes per character, when it is appended to its context
    and compressed with a Zstandard dictionary of identifiers. Identifiers already used in the code or corpus score low;
    random keys score about 1. Matches of `SECRET_PATTERNS` are reported regardless of novelty. Any other string of 16
    or more characters with mixed character classes is reported as `novel` if it reaches `min_novelty` and a sensitive
    keyword appears on the same line, shortly before it, on the line it continues, or in the label of its PEM block.

    Any number of segments separated only by dots or line breaks, as in a signed token or wrapped key, share a context.
    If one is a secret, or their combined novelty reaches the threshold, every segment from the first to the last that
    looks generated is reported as a separate span, including those that are short or compress well.

    Each row is scanned independently and in full, without a shuffle, so IDs and duplicate rows have no effect. Null or
    empty text has no secrets, and empty input returns an empty DataFrame.

    Args:
        docs_df: Documents with a `text` column.
        identifiers: Known safe identifiers, most frequent first; see `find_common_identifiers`.
        min_novelty: Minimum compressed bytes per character for a string to be considered random.

    Returns:
        `docs_df` with a `secrets` column added or replaced. Each span has `kind`, `start`, `end` (exclusive),
        `value_start` (after the key in an assignment) and `novelty`. Offsets are in code points. Spans from different
        patterns may overlap; they are sorted by start offset, then in `SECRET_PATTERNS` order.
    """
    spans_type = DataType.fromDDL(_SPANS_SCHEMA)

    @arrow_udf(spans_type)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = _SecretFinder(identifiers, min_novelty)
        for texts in batches:
            yield pa.array(
                [finder.scan(text.as_py()) for text in texts], to_arrow_type(spans_type)
            )

    return docs_df.withColumn("secrets", scan(text_or_empty()))


def redact_secrets(
    docs_df: DataFrame,
    identifiers: Sequence[str] = (),
    *,
    min_novelty: float = 0.7,
    mask: str = MASK,
) -> DataFrame:
    """Replace the secrets that `scan_secrets` detects in `text` with `mask`, merging overlapping spans.

    Only the value of an assignment is masked. All rows, null texts and other columns are preserved.
    """

    @arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = _SecretFinder(identifiers, min_novelty)
        for texts in batches:
            masked = (
                finder.redact(text.as_py(), mask) if text.is_valid else None
                for text in texts
            )
            yield pa.array(masked, texts.type, size=len(texts))

    return docs_df.withColumn("text", redact(col("text").cast("string")))


class _SecretFinder:
    """Secret detector that combines regex rules with dictionary-based compression scoring."""

    def __init__(self, identifiers: Sequence[str], min_novelty: float) -> None:
        # Put the most frequent identifiers last, where dictionary back-references are cheapest.
        content = " ".join([*_DEFAULT_IDENTIFIERS, *reversed(identifiers)]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary, write_content_size=False
        )
        self._min_novelty = min_novelty

    def scan(self, text: str) -> list[tuple[str, int, int, int, float]]:
        """Return the kind, start, end, value start and novelty of each secret."""
        findings, covered = [], bytearray(len(text))
        for kind, pattern in SECRET_PATTERNS.items():
            for match in pattern.finditer(text):
                start, end = match.span(1)
                if end - start >= _MIN_SECRET_LENGTH:
                    findings.append(
                        (
                            kind,
                            match.start(),
                            end,
                            start,
                            self._novelty(text, start, end),
                        )
                    )
                    covered[start:end] = b"\1" * (end - start)
        sensitive_mask = None
        for spans in _find_candidate_spans(text):
            candidates = [
                span
                for span in spans
                if _CANDIDATE.fullmatch(text, *span)
                and _MIXED_CHAR_CLASSES.search(text, *span)
            ]
            pattern_spans = {
                (start, end) for start, end in spans if all(covered[start:end])
            }
            if not candidates or len(pattern_spans) == len(spans):
                continue
            sensitive_mask = sensitive_mask or _mark_sensitive_positions(text)
            if any(sensitive_mask[start] for start, _ in spans):
                novelty = {
                    span: self._novelty(text, *span)
                    for span in spans
                    if span not in pattern_spans
                }
                secret_spans = pattern_spans | {
                    span
                    for span in candidates
                    if novelty.get(span, 0) >= self._min_novelty
                }
                generated_spans = _trim_to_generated_parts(text, spans)
                if secret_spans or self._are_novel_together(text, generated_spans):
                    novel_spans = secret_spans.union(generated_spans) - pattern_spans
                    findings += [
                        ("novel", start, end, start, novelty[start, end])
                        for start, end in novel_spans
                    ]
        return sorted(findings, key=lambda finding: finding[1])

    def redact(self, text: str, mask: str) -> str:
        """Return the text with its secrets masked."""
        chunks, offset = [], 0
        for start, end in sorted(
            (value_start, end) for _, _, end, value_start, _ in self.scan(text)
        ):
            if start >= offset:
                chunks += text[offset:start], mask
            offset = max(offset, end)
        return "".join([*chunks, text[offset:]])

    def _are_novel_together(self, text: str, spans: list[tuple[int, int]]) -> bool:
        return (
            len(spans) > 1
            and self._novelty(text, spans[0][0], spans[-1][1]) >= self._min_novelty
        )

    def _novelty(self, text: str, start: int, end: int) -> float:
        value = text[start:end]
        # Remove all occurrences of the value from its context so that a repeated key still scores as novel.
        context = (
            text[max(start - _CONTEXT_WINDOW, 0) : end + _CONTEXT_WINDOW]
            .replace(value, "")
            .encode()
        )
        compress = self._compressor.compress
        return max(
            len(compress(context + value.encode())) - len(compress(context)), 0
        ) / len(value)


def _find_candidate_spans(text: str) -> Iterator[list[tuple[int, int]]]:
    """Yield the span of each candidate token together with the spans of its continuation segments."""
    offset = 0
    while match := _CANDIDATE.search(text, offset):
        start, offset = match.span()
        # Skip the `n` of an escaped newline, which is not part of the token.
        if text.endswith("\\n", 0, start + 1) and _CANDIDATE.match(text, start + 1):
            start += 1
        spans = [(start, offset)]
        while match := _CONTINUATION.match(text, offset):
            spans.append(match.span(1))
            offset = match.end()
        yield spans


def _trim_to_generated_parts(
    text: str, spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Drop leading and trailing spans that do not look machine-generated."""
    generated_indices = [
        index for index, span in enumerate(spans) if _looks_generated(text, *span)
    ]
    if not generated_indices:
        return []
    first, last = generated_indices[0], generated_indices[-1]
    if first < last < len(spans) - 1:
        # After full Base64 lines, include a final line whose length is a multiple of four, even if it spells a word.
        prev_length, last_length, next_length = (
            end - start for start, end in spans[last - 1 : last + 2]
        )
        if prev_length == last_length >= next_length and next_length % 4 == 0:
            last += 1
    return spans[first : last + 1]


def _looks_generated(text: str, start: int, end: int) -> bool:
    """Return whether a span looks like encoded data rather than a word, identifier or file extension."""
    value = text[start:end]
    if _PEM_END.match(text, end) or _PADDED_BASE64.fullmatch(value):
        return True
    is_extension = len(value) < _MIN_SECRET_LENGTH and text[start - 1] == "."
    return (
        bool(_MIXED_CHAR_CLASSES.search(value))
        and not is_extension
        and not re.fullmatch(_IDENTIFIER, value)
    )


def _mark_sensitive_positions(text: str) -> bytearray:
    """Return a mask of the start offsets at which a token is in a sensitive context."""
    sensitive_spans = [
        block.span()
        for block in _PEM_BLOCK.finditer(text)
        if _SENSITIVE_KEYWORDS.search(block[1])
    ]
    for line in re.finditer(r"[^\r\n]+", text):
        keyword_starts = [
            keyword.start()
            for keyword in _SENSITIVE_KEYWORDS.finditer(text, *line.span())
        ]
        if keyword_starts:
            continuation = _CONTINUATION.match(text, line.end()) or line
            sensitive_spans.append(
                (
                    line.start(),
                    max(continuation.end(), keyword_starts[-1] + _KEYWORD_WINDOW + 1),
                )
            )
    sensitive_mask = bytearray(len(text))
    for start, end in sensitive_spans:
        sensitive_mask[start:end] = b"\1" * (end - start)
    return sensitive_mask
