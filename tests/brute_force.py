"""Pure-Python, row-at-a-time reference implementations of the library's transformations."""

from collections import Counter
from fractions import Fraction
from itertools import pairwise

import regex

from reviewloom.schemas import HEADER_NAMES, REQUIRED_FIELDS, REVIEW_FIELDS

_FIELD_PATTERN = regex.compile(
    r'(?:"((?:[^"]|"")*+)"|((?:[^,\r\n]|\r(?!\n))*+))(,|\r?\n|\Z)'
)


def strip(text: str) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def decode(body: bytes) -> tuple[str | None, str]:
    for encoding, codec in (("UTF-8", "utf-8-sig"), ("GB18030", "gb18030")):
        try:
            return encoding, body.decode(codec)
        except UnicodeDecodeError:
            continue
    return None, ""


def parse_csv(text: str) -> list[list[str]]:
    rows, row, position = [], [], 0
    while position < len(text) or row:
        match = _FIELD_PATTERN.match(text, position)
        quoted, unquoted, delimiter = match.groups()
        row.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if delimiter != ",":
            if row != [""] or quoted is not None:
                rows.append(row)
            row = []
        position = match.end()
    return rows


def read_file(file: dict) -> dict:
    """Parse an uploaded file and return it with `encoding`, `header` and `records` added."""
    encoding, text = decode(file["body"])
    header, *rows = parse_csv(text) or [[]]
    row_dicts = [dict(zip(header, row)) for row in rows]
    records = [
        {
            field: row.get(name) or None
            for name, field in zip(HEADER_NAMES, REVIEW_FIELDS)
        }
        for row in row_dicts
    ]
    return file | {"encoding": encoding, "header": header, "records": records}


def read_in_upload_order(files: list[dict]) -> list[dict]:
    return sorted(
        map(read_file, files), key=lambda file: (file["upload_time"], file["file_id"])
    )


def failure(file: dict, required_fields=REQUIRED_FIELDS) -> str | None:
    if not file["filename"].endswith(".csv"):
        return "not_csv"
    if file["encoding"] is None:
        return "undecodable"
    return None if set(required_fields) <= set(file["header"]) else "missing_columns"


def is_valid(record: dict) -> bool:
    return all(record[field] is not None for field in REQUIRED_FIELDS)


def titles(books: list[dict]) -> dict:
    newest_first = sorted(books, key=lambda book: -book["entry_id"])
    return {
        b["book_id"]: b["book_title"] for b in newest_first if b["book_id"] is not None
    }


def resolve_book_ids(records: list[dict], catalogue: dict) -> dict:
    first_titles = {
        r["book_id"]: r["book_title"]
        for r in reversed(records)
        if r["book_id"] is not None
    }
    return {
        key: key + "9" * (catalogue.get(key, title) != title)
        for key, title in first_titles.items()
    }


def add_books(records: list[dict], resolved_ids: dict, catalogue: dict) -> set:
    existing_ids = set(catalogue)
    for record in records:
        if record["book_id"] is not None:
            catalogue.setdefault(resolved_ids[record["book_id"]], record["book_title"])
    return set(catalogue) - existing_ids


def tokenize(text: str, lexicon: dict) -> list[tuple[int, str, str]]:
    """Return a `(sentence number, word, part of speech)` tuple for each token."""
    tokens, position, sentence = [], 0, 1
    max_word_length = max(map(len, lexicon), default=1)
    while position < len(text):
        word = raw_token = text[position]
        is_word = True
        if regex.match(r"\p{sc=Han}", word):
            prefixes = (
                text[position : position + n] for n in range(max_word_length, 0, -1)
            )
            word = raw_token = next(
                (prefix for prefix in prefixes if prefix in lexicon), word
            )
        elif match := regex.match(
            r"(?:(?!\p{sc=Han})[\p{L}\p{N}])+", text, pos=position
        ):
            word, raw_token = match[0].lower(), match[0]
        else:
            is_word = False
        if strip(raw_token):
            pos = (lexicon.get(word, {}).get("pos") or "X") if is_word else "PU"
            tokens.append((sentence, word, pos))
        sentence += word == "。"
        position += len(raw_token)
    return tokens


def _content_words(text: str, lexicon: dict, stop_words: set) -> list[tuple[int, str]]:
    tokens = tokenize(text, lexicon)
    return [
        (sentence, word)
        for sentence, word, pos in tokens
        if pos != "PU" and word not in stop_words
    ]


def keywords(text: str, lexicon: dict, stop_words: set) -> list[tuple[str, int]]:
    words = _content_words(text, lexicon, stop_words)
    edge_weights, degrees = Counter(), Counter()
    for (sentence, left), (next_sentence, right) in pairwise(words):
        if sentence == next_sentence and left != right:
            edge_weights.update([(left, right), (right, left)])
            degrees.update([left, right])
    scores = {word: 1_000_000 for _, word in words}
    for _ in range(5):
        new_scores = dict.fromkeys(scores, 150_000)
        for (source, target), weight in edge_weights.items():
            new_scores[target] += (
                85 * scores[source] * weight // (100 * degrees[source])
            )
        scores = new_scores
    return sorted(scores.items(), key=lambda entry: -entry[1])[:5]


def summary(text: str, lexicon: dict, stop_words: set) -> str:
    sentences = [strip(segment) for segment in text.split("。") if strip(segment)]
    if len(strip(text)) < 10 or text.count("。") < 2 or not sentences:
        return strip(text)
    word_sets = [
        {word for _, word in _content_words(s, lexicon, stop_words)} for s in sentences
    ]
    sentence_freq = Counter(word for words in word_sets for word in words)
    scores = [
        Fraction(sum(sentence_freq[w] - 1 for w in words), len(words) or 1)
        for words in word_sets
    ]
    top_indices = sorted(range(len(sentences)), key=lambda i: -scores[i])[:2]
    return "".join(sentences[i] + "。" for i in sorted(top_indices))
