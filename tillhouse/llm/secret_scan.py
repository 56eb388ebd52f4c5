"""Detect and redact credentials in three stages of increasing cost.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regular expression is only tried
at a keyword hit, anchored at that position. If the format includes a checksum, it must also be valid,
which filters out placeholders and examples. Rows are scanned independently, with no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col

from tillhouse.llm import checksums


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. A `pattern` match must start with one of the case-insensitive `keywords`.

    The secret is the named group `value` if present, otherwise the whole match. It must have at least
    `min_length` characters and pass `check`. Non-ASCII characters are replaced with `?` before matching.
    A rule without keywords must have a pattern of the form `[class]+`, and is tried on runs of at least
    `min_length` such characters. A secret that fully matches `harmless` is reported but not redacted.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    check: Callable[[str], bool] | None = None
    harmless: str | None = None


# Heuristic rules that detect secrets by context or shape alone.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretRule("access", ("akia",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", (), r"[0-9a-f]+", min_length=24, harmless=r"\d+(?:e\d{0,3})?"),
)

# A private key has headers and Base64 between its BEGIN and END markers; line breaks may be escaped.
_PRIVATE_KEY_MARKER_PATTERN = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_PRIVATE_KEY_BODY_PATTERN = r"[\w\s+/=\\:,.()]+"

# Rules for published token and private key formats.
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        check=checksums.crc32_holds,
    ),
    SecretRule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", check=checksums.crc32_holds),
    SecretRule(
        "age",
        ("age-secret-key-1",),
        f"AGE-SECRET-KEY-1[{checksums.BECH32_ALPHABET.upper()}]{{58}}",
        check=checksums.bech32_holds,
    ),
    SecretRule(
        "wallet",
        ("xprv",),
        f"xprv[{checksums.BASE58_ALPHABET}]{{107}}",
        check=checksums.base58check_holds,
    ),
    SecretRule(
        "jwt",
        ("eyj",),
        r"(?<![\w-])eyJ[\w-]+\.[\w-]+\.[\w-]+",
        check=checksums.jwt_header_holds,
    ),
    SecretRule(
        "pem",
        ("-----begin ",),
        f"-----BEGIN {_PRIVATE_KEY_MARKER_PATTERN}{_PRIVATE_KEY_BODY_PATTERN}(?:-{_PRIVATE_KEY_BODY_PATTERN})*-----END {_PRIVATE_KEY_MARKER_PATTERN}",
        92,
    ),
)

RULES = BASE_RULES + FORMAT_RULES

_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("value_start", pa.int64()),
    ]
)


def find_secret_spans(text: Column, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return the secret spans in a text, ordered by start and then by rule: `kind`, `start`, `end`, `value_start`.

    Offsets are in code points, and `end` is exclusive. Matches are leftmost and non-overlapping within
    a kind, even if a match is later discarded as too short; different kinds may overlap. Texts are
    never truncated, and a null or empty text yields no spans.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = _SecretScanner(rules)
        return pa.array(
            [scanner.spans(text) for text in _decode_texts(texts)], pa.list_(_SPAN_TYPE)
        )

    return arrow_udf(
        scan_batch,
        "array<struct<kind: string, start: long, end: long, value_start: long>>",
    )(text)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return `doc_id` and the `secrets` spans for every row, including duplicates. An empty input yields no rows."""
    return documents.select(
        "doc_id", find_secret_spans(col("text"), rules).alias("secrets")
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "<SECRET>",
) -> DataFrame:
    """Replace each secret value with `placeholder`; overlapping values share one placeholder.

    Everything else is unchanged, including null texts. If present, `n_chars` is updated for redacted texts.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanner = _SecretScanner(rules)
        return pa.array(
            [
                _redact_text(text, scanner.harmful_values(text), placeholder)
                for text in _decode_texts(texts)
            ],
            pa.string(),
        )

    redacted_text = arrow_udf(redact_batch, "string")(col("text"))
    columns = {"text": coalesce(redacted_text, "text")}
    if "n_chars" in documents.columns:
        columns["n_chars"] = coalesce(F.length(redacted_text), "n_chars").cast(
            documents.schema["n_chars"].dataType
        )
    return documents.withColumns(columns)


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )


def _redact_text(
    text: str, spans: Iterator[tuple[int, int]], placeholder: str
) -> str | None:
    """Return the redacted text, or None if there is nothing to redact, to avoid sending clean texts back to the JVM."""
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:] if parts else None


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rules_by_keyword = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[keyword.lower()].append(rule_index)
        self.keywords = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self.keywords.add_word(keyword, (len(keyword), rule_indices))
        self.keywords.make_automaton()
        self.classes = {
            rule_index: bytes(
                bool(self.patterns[rule_index].match(chr(code))) for code in range(256)
            )
            for rule_index, rule in enumerate(rules)
            if not rule.keywords
        }

    def spans(self, text: str) -> list[tuple[str, int, int, int]]:
        # Encode one byte per code point so that byte offsets equal character offsets.
        ascii_bytes = text.encode("ascii", "replace")
        text = ascii_bytes.decode("ascii")
        matches, last_match_end = [], defaultdict(int)
        for start, rule_index in sorted(self._hits(ascii_bytes)):
            rule = self.rules[rule_index]
            if start >= last_match_end[rule_index] and (
                match := self.patterns[rule_index].match(text, start)
            ):
                last_match_end[rule_index] = match.end()
                value_group = "value" if "value" in match.re.groupindex else 0
                if len(match[value_group]) >= rule.min_length and (
                    not rule.check or rule.check(match[value_group])
                ):
                    matches.append(
                        (rule.kind, start, match.end(), match.start(value_group))
                    )
        return matches

    def harmful_values(self, text: str) -> Iterator[tuple[int, int]]:
        for kind, _, end, start in self.spans(text):
            allowlist_patterns = [
                rule.harmless
                for rule in self.rules
                if rule.kind == kind and rule.harmless
            ]
            if not any(
                re.fullmatch(pattern, text[start:end]) for pattern in allowlist_patterns
            ):
                yield start, end

    def _hits(self, ascii_bytes: bytes) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each candidate match."""
        if len(self.keywords):
            for last_index, (length, rule_indices) in self.keywords.iter(
                ascii_bytes.lower().decode("ascii")
            ):
                yield from (
                    (last_index + 1 - length, rule_index) for rule_index in rule_indices
                )
        for rule_index, translation_table in self.classes.items():
            mask = ascii_bytes.translate(translation_table) + b"\0"
            min_run = b"\1" * self.rules[rule_index].min_length
            end = 0
            while (start := mask.find(min_run, end)) >= 0:
                yield start, rule_index
                end = mask.find(b"\0", start)
