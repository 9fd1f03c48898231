"""Generate synthetic training data for the secret tagger when no labelled secrets are available.

Random credentials and similar-looking non-secrets (hard negatives) are injected into full corpus
documents, so the tagger learns what ordinary corpus text looks like. Additional examples imitate
prose, configuration, source code and markup, which may be underrepresented in the corpus. All
injected values are synthetic.
"""

import io
import random
import re
import string
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.noise import keyed_uniform
from shelfcast.llm.secret_scan import (
    SPANS_SCHEMA,
    Span,
    find_rule_spans,
    spans_to_arrow,
)

# Approximate number of document words per injected phrase.
_WORDS_PER_PHRASE = 50
_ALNUM = string.ascii_letters + string.digits
_BASE64 = _ALNUM + "+/"
_BASE64_URL = _ALNUM + "-_"
_HEX = "0123456789abcdef"
_ALPHABETS = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    _HEX,
    "ABCDEF",
)

_KEY_PREFIXES = ("ghp_", "gho_", "glpat-", "xoxb-", "sk_live_", "sk-", "npm_", "AIza")
_KEY_NAMES = (
    "token",
    "api_key",
    "apiKey",
    "SECRET_KEY",
    "client_secret",
    "auth",
    "credential",
)
_PASSWORD_NAMES = ("password", "Password", "passwd", "pwd", "DB_PASS", "passphrase")
_SECRET_CUE_NAMES = (*_PASSWORD_NAMES, *_KEY_NAMES, "key", "secret", "basic")
_NON_SECRET_NAMES = (
    "id",
    "request_id",
    "version",
    "name",
    "host",
    "path",
    "order",
    "model",
    "mode",
)
_ASSIGNMENT_TEMPLATES = (
    "{} = \0",
    "{}=\0",
    '{} = "\0"',
    '"{}": "\0",',
    "{}: '\0'",
    "{}: \0",
    "{} is \0.",
)
_MENTION_TEMPLATES = ("{} is \0.", "{} \0", "{} to \0", "{}, \0")
_STANDALONE_TEMPLATES = ("\0", "\0", "\0.", "\0,", "(\0)", '"\0"')
_PLAIN_WORDS = """
    required invalid reset user value main data server a get set read write file name path list
    item error type text line next string buffer stream handler result context default is to from
    http xml io url max len str dict args index check format length parser cache
""".split()
_LITERALS = (
    "None",
    "null",
    "True",
    "false",
    "0",
    "-1",
    "str",
    "''",
    '""',
    "[]",
    "{}",
    "...",
)
_FORMAT_SPECIFIERS = ("%s", "%d", "%r", "%02d", "%4x", "%-12s", "%.3f", "%Y", "%H")
# Code and markup templates. Placeholders: identifier (N), secret-related name (S), literal (L),
# a few words (W), non-secret value (C), format string (F) and horizontal rule (R).
_SOURCE_LINE_TEMPLATES = (
    "S = N",
    "S = L",
    "S=N,",
    "self.S = S",
    "S = N(N, L)",
    "S = N.N[L]",
    "S: N = L",
    "def N(self, S=L, N=L):",
    "N = N(N, S=N)",
    "N(S='N', N='C')",
    "if S is L: return N",
    "if not N.N(N) and N != L:",
    "class N(N, N):",
    "@N.N",
    "from N import N, N",
    '"N", "N", "N",',
    "N = C",
    "N = 'C' + N",
    "{'S': N, 'N': L}",
    "const N = (N) => N * 2 % N;",
    "N = r'^[a-zA-Z0-9_]+(?:N|[0-9A-Fa-f]{2})*$'",
    "raise N('W %s' % N)",
    "return 'F' % (N, N)",
    'print("F")',
    "S: ${N}",
    "# W S is W",
    "# R",
    "R",
    "R W R",
    "| N | C | W |",
    "**W** `N` [W](C)",
    '<a class="N" href="C">W</a>',
    '<input type="S" name="N"/>',
    "<!-- W --> &N;",
)
_PLACEHOLDER = re.compile(r"\b[NSLWCFR]\b")


def generate_secret_examples(
    docs: DataFrame, n_examples: int = 4000, seed: int = 42, n_documents: int = 200
) -> DataFrame:
    """Generate at most ``n_examples`` rows of ``text`` and its ``secrets``, for any corpus size.

    Up to ``n_documents`` rows are based on full documents, sampled by hash. Documents that already
    match a secret detection rule are skipped, since they may contain other unlabelled secrets.
    """
    n_documents = min(n_documents, n_examples)
    # Downsample first to bound the input of the single task that selects the lowest hash values.
    sample_fraction = 2 * n_documents / max(docs.count(), 1)
    sampled_docs = (
        docs.select(
            keyed_uniform(["doc_id", "text"], seed, "example").alias("lot"), "text"
        )
        .filter((F.col("lot") < sample_fraction) & F.isnotnull("text"))
        .distinct()
        .orderBy("lot")
        .limit(n_documents)
    )
    synthetic_ids = docs.sparkSession.range(
        0, n_examples - n_documents, numPartitions=1
    )

    def inject_secrets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean_rows = (
                row
                for row in batch.to_pylist()
                if not find_rule_spans(row["text"] or "")
            )
            examples = [
                _PhraseGenerator(f"{seed} {row['lot']}").example(row["text"])
                for row in clean_rows
            ]
            texts = pa.array([text for text, _ in examples], pa.string())
            yield pa.record_batch(
                {"text": texts, "secrets": spans_to_arrow([row[1] for row in examples])}
            )

    sources = sampled_docs.union(synthetic_ids.selectExpr("double(id)", "string(NULL)"))
    return sources.mapInArrow(inject_secrets, f"text string, secrets {SPANS_SCHEMA}")


class _PhraseGenerator(random.Random):
    """Generates random phrases, each a template with one placeholder and a value to fill it."""

    def example(self, document: str | None) -> tuple[str, list[Span]]:
        """Inject phrases into ``document`` (synthetic text if None); return the text and secret spans."""
        if document is not None:
            parts, separator = document.split(" "), " "
        elif self.random() < 0.4:
            parts = [self._word() for _ in range(self.randint(2, 9))]
            separator = " "
        else:
            parts = [self._source_line() for _ in range(self.randint(0, 4))]
            separator = "\n"
        n_phrases = self.randint(1, 2) + len(parts) // _WORDS_PER_PHRASE
        insert_counts = Counter(self.choices(range(len(parts) + 1), k=n_phrases))
        buffer, spans = io.StringIO(newline=""), []
        for position, part in enumerate([*parts, ""]):
            for _ in range(insert_counts[position]):
                is_secret = self.random() < 0.45
                template, value = self._secret() if is_secret else self._decoy()
                start = buffer.tell() + template.index("\0")
                spans += [("planted", start, start + len(value))] * is_secret
                buffer.write(template.replace("\0", value) + separator)
            buffer.write(part + separator)
        return buffer.getvalue(), spans

    def _secret(self) -> tuple[str, str]:
        draw = self.random()
        if draw < 0.25:
            return self._assigned(_PASSWORD_NAMES), self._password()
        if draw < 0.35:
            return (
                f"postgres://{self._word()}:\0@{self._word()}.example.com/db",
                self._password(),
            )
        if draw < 0.55:
            return self._assigned(_KEY_NAMES), self._key()
        if draw < 0.65:
            return f"Authorization: {self.choice(('Bearer', 'Basic'))} \0", self._key()
        if draw < 0.7:
            lines = [self._run(_BASE64, 64) for _ in range(self.randint(1, 3))]
            body = "\n".join([*lines, self._run(_BASE64, 4, 60) + self._run("=", 0, 2)])
            return "-----BEGIN PRIVATE KEY-----\n\0\n-----END PRIVATE KEY-----", body
        return self.choice(_STANDALONE_TEMPLATES), self._key()

    def _decoy(self) -> tuple[str, str]:
        draw = self.random()
        if draw < 0.2:
            return (
                self.choice(_MENTION_TEMPLATES).format(self.choice(_SECRET_CUE_NAMES)),
                self._word(),
            )
        template = (
            self._assigned(_NON_SECRET_NAMES)
            if draw < 0.5
            else self.choice(_STANDALONE_TEMPLATES)
        )
        return template, self._code()

    def _key(self) -> str:
        return self.choice(
            (
                self.choice(_KEY_PREFIXES) + self._run(_ALNUM, 20, 40),
                self.choice(("AKIA", "ASIA"))
                + self._run(string.ascii_uppercase + "234567", 16),
                ".".join(
                    prefix + self._run(_BASE64_URL, 17, 50)
                    for prefix in ("eyJ", "eyJ", "")
                ),
                self._run(_BASE64, 32, 60) + self._run("=", 0, 2),
                self._run(_ALNUM, 20, 48),
                self._run(self.choice((_HEX, _HEX.upper())), 32, 64),
            )
        )

    def _password(self) -> str:
        word = self._word()
        digits = self._run(string.digits, 1, 4)
        return self.choice(
            (
                word + digits,
                word.capitalize() + digits,
                self._run(_ALNUM, 8, 18),
                self._run(_ALNUM, 4, 9)
                + self.choice("!#$%&*")
                + self._run(_ALNUM, 1, 8),
            )
        )

    def _code(self) -> str:
        words = [self._word() for _ in range(self.randint(2, 5))]
        numbers = [str(self.randrange(256)) for _ in range(4)]
        return self.choice(
            (
                str(uuid.UUID(int=self.getrandbits(128))),
                ".".join(numbers[: self.randint(2, 4)]),
                "-".join(numbers[: self.randint(2, 4)]),
                f"+1 ({numbers[0]}) 555-{self._run(string.digits, 4)}",
                f"20{self._run(string.digits, 2)}-01-15T10:{numbers[0]}:00Z",
                self._run(string.digits, 1, 20),
                f"{words[0]}.{numbers[0]}@{words[1]}{numbers[1]}.example.com",
                f"https://{words[0]}.example.com:{numbers[0]}/{'/'.join(words + numbers[:1])}",
                self.choice("_-/").join(words + numbers[: self.randint(0, 1)]),
                self.choice(("_", "")).join(words).upper(),
                words[0] + "".join(map(str.capitalize, words[1:])),
                self.choice((str.lower, str.upper, str.capitalize))(words[0])
                + numbers[0],
                self.choice((str.lower, str.capitalize))("".join(words)),
                self.choice(("0x", "#"))
                + self._run(self.choice((_HEX, _HEX.upper())), 2, 16),
                "".join(self.sample(_ALPHABETS, self.randint(1, 3)))
                + self._run("+/_-=", 0, 2),
                self._name(),
                "/".join([self._name(), *words[1:], f"{words[0]}-{numbers[0]}"])
                + ".txt",
            )
        )

    def _source_line(self) -> str:
        """Generate a secret-free line of code or markup, retrying if a detection rule matches it."""
        generators = {
            "N": self._name,
            "S": lambda: self.choice(_SECRET_CUE_NAMES),
            "L": lambda: self.choice(_LITERALS),
            "W": lambda: " ".join(self._word() for _ in range(self.randint(1, 3))),
            "C": self._code,
            "F": lambda: self.choice("-/: ").join(
                self.choices(_FORMAT_SPECIFIERS, k=self.randint(1, 4))
            ),
            "R": lambda: self.choice("#=-*~_+!%") * self.randint(3, 24),
        }
        line = _PLACEHOLDER.sub(
            lambda match: generators[match[0]](), self.choice(_SOURCE_LINE_TEMPLATES)
        )
        return self._source_line() if find_rule_spans(line) else line

    def _name(self) -> str:
        """Generate an identifier in a common naming style, sometimes with an acronym or a number."""
        words = self.choices(_PLAIN_WORDS, k=self.choice((1, 1, 2, 2, 3, 4, 6)))
        if len(words) > 1 and self.random() < 0.25:
            words[self.randrange(len(words))] += self.choice(
                ("2", "8", "32", "64", "256")
            )
        camel = "".join(
            w.upper() if self.random() < 0.15 else w.capitalize() for w in words
        )
        snake = "_".join(words)
        return self.choice(
            (snake, f"_{snake}", snake.upper(), "".join(words), camel, f"_{camel}")
        )

    def _assigned(self, names: tuple[str, ...]) -> str:
        return self.choice(_ASSIGNMENT_TEMPLATES).format(self.choice(names))

    def _word(self) -> str:
        return self.choice(
            (self.choice(_PLAIN_WORDS), self._run(string.ascii_lowercase, 3, 10))
        )

    def _run(self, alphabet: str, min_length: int, max_length: int = 0) -> str:
        return "".join(
            self.choices(
                alphabet, k=self.randint(min_length, max(min_length, max_length))
            )
        )
