"""Credentials in texts, with false findings removed by a random forest.

Two kinds of candidates are proposed: values of any form assigned to a name like
``password``, and long runs of the characters that keys are made of, wherever
they stand.  A random forest tells credentials from the rest by the candidate's
length, how its characters change kind, how much of it common word pieces cover,
whether it looks like a path or a piece of code, and the words around it.  It is
trained on labelled findings.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webweave.llm.word_arrays import map_texts
from webweave.session import new_work_dir, write_table
from webweave.sources.tables import table_path

#: A key by its characters; "=" only pads its end, so the name in NAME=value stays out.
KEY = re.compile(rb"[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=\"'-]))?")
#: Names that people give to credentials.
CREDENTIAL_NAME = re.compile(
    rb"(?i)api[_-]?key|access[_-]?key|auth(?!or)|credential|passphrase|passw|private[_-]?key|pwd|secret|token(?!s|i)"
)
#: What stands before the separator when a value is assigned to a credential name.
NAME_BEFORE = re.compile(rb"(?:" + CREDENTIAL_NAME.pattern[4:] + rb")[\w.-]{0,30}[\"'`\]]{0,2}[ \t]{0,8}$", re.IGNORECASE)
VALUE = re.compile(
    rb"""[=:]>?[ \t]{0,8}(?:"((?:[^"\\\n]|\\.){4,200})"|'((?:[^'\\\n]|\\.){4,200})'|`([^`\n]{4,200})`|([^\s"'`=:][^\s"'`]{3,}))"""
)
QUERY_BEFORE = re.compile(rb"[?&][\w.-]*$")
LOGIN = re.compile(rb"://[^\s/:@]{0,80}:([^\s/@]{3,200})@")
SCHEME_BEFORE = re.compile(rb"(?i)\b(?:bearer|basic)\s+$")
CHECKSUM_NAME = re.compile(rb"(?i)checksum|commit|digest|etag|hash|md5|revision|sha-?\d|uuid")
#: Values that stand for a credential kept elsewhere, or for none.
STAND_IN = re.compile(
    rb"(?i)(?:none|null|nil|true|false|undefined|str|string|bytes|optional|required|your\W.*|x+|\*+|\.+|<.*>|\$\{.*|\$[A-Z_]+|\{\{.*|[\w.]+[(\[].*)[,;]?"
)
#: Frequent English letter pairs and triples, whose share tells words from random strings.
WORD_PIECES = re.compile(rb"(?:the|and|ing|ion|ent|her|tha|nth|int|ere|tio|ter|est|ers|ati|hat|ate|all|eth|hes|ver|his|oft|ith)")
KINDS = bytes(
    ord("a") if chr(c).islower() else ord("A") if chr(c).isupper() else ord("0") if chr(c).isdigit() else ord("-")
    for c in range(128)
) + b"-" * 128
FEATURES = [
    "length", "changes", "digits", "capitals", "distinct", "hexadecimal", "dictionary", "slashes", "stand_in",
    "quoted", "assigned", "adjacent", "named", "mentioned", "checksum", "plain_before", "plain_after",
]
PLACEHOLDER = "[secret]"


def _describe(text: bytes, start: int, end: int, named: bool) -> list[float]:
    found = text[start:end]
    size = len(found)
    kinds = found.translate(KINDS)
    before, after = text[max(0, start - 40) : start], text[end : end + 20]
    left = before.rstrip(b"\"'` ")
    words_before, words_after = before.split(), after.split()
    return [
        float(size),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
        kinds.count(b"0") / size,
        kinds.count(b"A") / size,
        len(set(found)) / size,
        float(not found.lower().strip(b"0123456789abcdef")),
        3 * len(WORD_PIECES.findall(found.lower())) / size,
        float(found.count(b"/")),
        float(bool(STAND_IN.fullmatch(found))),
        float(before[-1:] in (b'"', b"'", b"`") and after[:1] == before[-1:]),
        float(left[-1:] in (b"=", b":")),
        float(before[-1:] in (b"=", b":")),
        float(named),
        float(bool(CREDENTIAL_NAME.search(before))),
        float(bool(CHECKSUM_NAME.search(before))),
        float(words_before != [] and words_before[-1].isalpha()),
        float(words_after != [] and words_after[0].isalpha()),
    ]


def _assigned_values(text: bytes) -> Iterator[tuple[int, int]]:
    """Byte ranges of values assigned to credential names, and of passwords in addresses."""
    at = 0
    while match := VALUE.search(text, at):
        at = match.start() + 1
        before = text[max(0, match.start() - 60) : match.start()]
        if not NAME_BEFORE.search(before):
            continue
        start, end = match.span(match.lastindex)
        if match.lastindex == 4:
            if QUERY_BEFORE.search(before):
                end = start + len(re.split(rb"[&#]", text[start:end], maxsplit=1)[0])
            end = start + len(text[start:end].rstrip(b",;.)]}>"))
            if SCHEME_BEFORE.fullmatch(text[start:end] + b" "):
                continue  # the credential follows the scheme
        if end - start >= 4:
            yield start, end
            at = end
    for match in LOGIN.finditer(text):
        yield match.span(1)


def _candidates(text: bytes) -> list[tuple[int, int, bool]]:
    """Byte ranges in order, without overlaps, and whether each has a credential's name."""
    keys = [m.span() for m in KEY.finditer(text) if text[m.end() : m.end() + 1] != b"=" and m[0].strip(b"+/_-=")]
    found, last = [], 0
    for start, end in sorted(set(_assigned_values(text))):
        # Of a quoted sentence with a key in it, the key is the candidate.
        sentence = b" " in text[start:end] and any(start <= a and b <= end for a, b in keys)
        if start >= last and not sentence:
            found.append((start, end, True))
            last = end
    named, place = list(found), 0
    for start, end in keys:
        while place < len(named) and named[place][1] <= start:
            place += 1
        if place == len(named) or end <= named[place][0]:
            found.append((start, end, bool(SCHEME_BEFORE.search(text[max(0, start - 12) : start]))))
    return sorted(found)


def find_candidates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per candidate: ``doc_id``, its byte range in the UTF-8 text, and ``FEATURES``.

    Null and empty texts have no candidates."""
    names = ["doc_id", "start", "end", *FEATURES]

    def find(batch: pa.RecordBatch, texts: list[bytes | None]) -> Iterator[pa.RecordBatch]:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), texts):
            for start, end, named in _candidates(text or b""):
                rows.append((doc_id, start, end, *_describe(text, start, end, named)))
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.int64()] + [pa.float64()] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, start long, end long, " + ", ".join(f"{f} double" for f in FEATURES)
    return map_texts(rows, ["doc_id"], "text", find, schema)


def sure_label() -> Column:
    """A label for findings nobody has reviewed, null where only a reader could tell.

    1 for a value with digits assigned to a credential name; 0 for stand-ins, and
    for plain numbers and words without such a name.  A string that looks like a
    key but has no name may be one, so it gets no label."""
    plain = (F.col("digits") == 1) | ((F.col("digits") == 0) & (F.col("changes") <= 0.1))
    return (
        F.when(F.col("stand_in") == 1, 0.0)
        .when((F.col("named") == 1) & (F.col("length") >= 8) & F.col("digits").between(0.01, 0.99), 1.0)
        .when((F.col("named") == 0) & (F.col("mentioned") == 0) & plain, 0.0)
    )


WORDS = (
    "about account after again blue change city country data default example family file first follow garden green "
    "group house index install large letter light local market master monday mountain music number office orange page "
    "paper people picture place please point project public reading report river school second server silver simple "
    "small station summer system table travel update user value version water weather window winter world yellow"
).split()


def typical_findings(count: int = 6000) -> list[list[float]]:
    """``FEATURES`` and a label of generated findings: keys and passwords in the
    forms people write them, and the numbers, names, paths and checksums that
    resemble them.  They cover the forms that a collection of texts lacks."""
    chance = random.Random(5)
    pick = chance.choice

    def run(letters: str, least: int, most: int) -> str:
        return "".join(chance.choices(letters, k=chance.randint(least, most)))

    def words(least: int, most: int, between: str) -> str:
        return between.join(chance.choices(WORDS, k=chance.randint(least, most)))

    digits, small = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    hexadecimal, mixed = digits + "abcdef", digits + small + small.upper()
    keys = [
        lambda: run(hexadecimal, 16, 64), lambda: run(hexadecimal, 32, 40), lambda: run(hexadecimal.upper(), 16, 64),
        lambda: run(mixed, 16, 64), lambda: run(mixed + "+/", 20, 88) + pick(["", "=", "=="]),
        lambda: "AKIA" + run(small.upper() + "234567", 16, 16), lambda: run(small, 2, 4) + pick("_-") + run(mixed, 20, 40),
    ]
    passwords = [
        lambda: run(mixed, 6, 15), lambda: run(mixed + "!@#$%^&*?.-_", 6, 20), lambda: pick(WORDS) + run(digits, 1, 4),
        lambda: pick(WORDS).title() + run(digits, 1, 4) + pick("!?#$*"), lambda: words(1, 3, pick(["", "-", "_"])), lambda: run(digits, 4, 12),
    ]
    names = ["password", "db_password", "passwd", "pwd", "secret", "client_secret", "token", "auth_token", "api_key", "access_key"]
    resembling = [
        lambda: run(digits, 16, 24), lambda: words(3, 7, "-"), lambda: words(3, 6, "_"), lambda: words(3, 6, "/"),
        lambda: words(3, 6, "-") + "-" + run(digits, 1, 4), lambda: words(2, 4, "/") + run(digits, 1, 4) + "/" + words(1, 3, "_"),
        lambda: "".join(w.title() for w in chance.choices(WORDS, k=4)), lambda: words(3, 4, ""), lambda: words(3, 4, "").upper(),
        lambda: f"20{run(digits, 2, 2)}-0{pick('123456789')}-1{pick(digits)}-{run(digits, 6, 6)}",
        lambda: "-".join(run(hexadecimal, n, n) for n in (8, 4, 4, 4, 12)),
    ]
    stand_ins = ["None,", "null", "true", "required", "string", "str,", "${SECRET}", "$TOKEN", "<password>", "get_token()", "os.environ[0]", "********", "xxxxxxxx"]
    rows = []
    for number in range(count):
        name, kind, label = pick(names), number % 6, float(number % 6 < 3)
        name = pick([name, name.upper()])
        if kind == 0:
            value, forms = pick(keys)(), ["{} ", "({}) ", "Bearer {} ", "Authorization: Bearer {}\n", '"{}" ', "key {}\n"]
        elif kind in (1, 2):
            value = pick(keys if kind == 1 else passwords)()
            forms = [f"{name}{x}" for x in ("={}\n", ' = "{}" ', ": '{}'\n", '": "{}", ', "={} ", ": {}\n")]
        elif kind == 3:
            value, forms = pick(resembling)(), ["{} ", "({}) ", '"{}" ', "id={}\n", "name: {} ", "/{} "]
        elif kind == 4:
            value, forms = run(hexadecimal, 32, 64), ["commit {} ", "sha256: {}\n", 'md5 = "{}" ', "checksum={}\n", "uuid: {} "]
        elif chance.random() < 0.6:
            value, forms = pick(stand_ins), [f"{name}{x}" for x in ("={}\n", " = {}\n", ": {} ", '": {}, ')]
        else:
            value, forms = pick(WORDS), [f"{name}: {{}} "]
        before, after = pick(forms).split("{}")
        before, after = (words(0, 5, " ") + pick([" ", "\n", ". "]) + before).encode(), (after + words(1, 5, " ")).encode()
        text = before + value.encode() + after
        named = kind in (1, 2, 5) or bool(SCHEME_BEFORE.search(before))
        rows.append([*_describe(text, len(before), len(before) + len(value), named), label])
    return rows


def _assembled(candidates: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates)


def train_forest(findings: DataFrame, trees: int = 30) -> RandomForestClassificationModel | None:
    """A forest from ``FEATURES`` and a ``label`` of 0 or 1; None unless both labels occur."""
    if findings.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=5, featureSubsetStrategy="sqrt")
    return forest.fit(_assembled(findings))


def scan_secrets(documents: DataFrame, findings: DataFrame | None = None, max_findings: int = 20_000) -> DataFrame:
    """``doc_id, start, end, score`` of every credential found.

    ``findings`` are labelled candidates as ``find_candidates`` gives them, with a
    ``label`` of each kind.  Without them, the forest learns from
    ``typical_findings`` and from up to ``max_findings`` candidates of each kind
    that ``sure_label`` can label in the documents.
    """
    spark = documents.sparkSession
    candidates = write_table(find_candidates(documents), new_work_dir(spark, "secret-candidates"))
    typical = spark.createDataFrame(typical_findings(), ", ".join(f"{f} double" for f in [*FEATURES, "label"]))
    if findings is None:
        labelled = candidates.withColumn("label", sure_label())
        order = F.xxhash64("doc_id", "start")
        findings = typical
        for label in (0, 1):
            own = labelled.where(F.col("label") == label).orderBy(order).limit(max_findings)
            findings = findings.union(own.select(*typical.columns))
    forest = train_forest(findings) or train_forest(typical)
    scored = forest.transform(_assembled(candidates)).withColumn("score", vector_to_array("probability")[1])
    return scored.where("score >= 0.5").select("doc_id", "start", "end", "score")


def redact(documents: DataFrame, secrets: DataFrame) -> DataFrame:
    """The documents with ``PLACEHOLDER`` in place of every secret; all columns stay.

    ``n_chars``, where present, follows the new text."""
    found = "_ranges"
    while found in documents.columns:
        found += "_"
    ranges = secrets.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(found))

    @F.pandas_udf("string")
    def cut(texts, ranges):
        out = []
        for text, found in zip(texts, ranges):
            if text is not None and found is not None:
                data, at, kept = text.encode(), 0, []
                for span in found:
                    kept += [data[at : span["start"]], PLACEHOLDER.encode()]
                    at = span["end"]
                text = b"".join([*kept, data[at:]]).decode()
            out.append(text)
        return type(texts)(out, dtype=object)

    joined = documents.join(ranges, "doc_id", "left")
    # Only documents with a secret pass through Python.
    hit, clean = joined.where(F.col(found).isNotNull()), joined.where(F.col(found).isNull())
    hit = hit.withColumn("text", cut("text", found))
    if "n_chars" in documents.columns:
        hit = hit.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return hit.select(*documents.columns).union(clean.select(*documents.columns))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credential in the folder's documents, with the forest's score."""
    return scan_secrets(spark.read.parquet(table_path(data_dir, "documents")))
