"""Expressions that build a writing prompt from a user's selected tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    concat,
    create_map,
    exists,
    get,
    instr,
    length,
    lit,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from reviewloom.functions.arrays import deduplicate_by_field, or_empty
from reviewloom.functions.text import strip

# A tag can be followed by a note in full-width parentheses.
NOTE_OPEN, NOTE_CLOSE = "（", "）"

# Subject template for each writing type. Other types fall back to STORY_TEMPLATE.
SUBJECT_TEMPLATES = {
    "expository": "关于%s的说明",
    "argumentative": "关于%s的思考",
    "descriptive": "%s",
    "commentary": "关于%s的评论",
    "creative_poetry": "关于%s的诗歌",
}
STORY_TEMPLATE = "关于%s的故事"

# Template variants. TOPIC is used for argumentative writing on a specified topic.
PLAIN, TOPIC = "plain", "topic"


def parse_tag_entries(entries: Column) -> Column:
    """Parse entries into `(tag, info)` structs, keeping the first per tag and preserving order.

    `info` is null for entries without a note.
    """

    def parse_entry(entry: Column) -> Column:
        open_pos = instr(entry, NOTE_OPEN)
        has_note = entry.endswith(NOTE_CLOSE) & (open_pos > 0)
        tag = strip(substring_index(entry, NOTE_OPEN, 1))
        note = strip(entry.substr(open_pos + 1, length(entry) - open_pos - 1))
        return struct(
            when(has_note, tag).otherwise(entry).alias("tag"),
            when(has_note & (note != ""), note).alias("info"),
        )

    stripped = transform(or_empty(entries), strip)
    parsed_entries = transform(
        F.filter(stripped, lambda entry: entry != ""), parse_entry
    )
    return deduplicate_by_field(parsed_entries, "tag")


def get_plain_tags(parsed_entries: Column) -> Column:
    """Return the tags of the parsed entries that have no note."""
    return F.filter(parsed_entries, lambda entry: entry["info"].isNull())["tag"]


def get_annotated_tags(parsed_entries: Column) -> Column:
    """Return the parsed entries that have a note."""
    return F.filter(parsed_entries, lambda entry: entry["info"].isNotNull())


def build_subject(writing_type: Column, tags: Column) -> Column:
    """Fill the writing type's subject template with the first non-null tag."""
    templates = create_map(
        *(lit(text) for entry in SUBJECT_TEMPLATES.items() for text in entry)
    )
    first_tag = coalesce(get(array_compact(tags), 0), lit(""))
    return replace(
        coalesce(templates[writing_type], lit(STORY_TEMPLATE)), lit("%s"), first_tag
    )


def subject(writing_type: Column, tags: Column, tag_infos: Column) -> Column:
    """Build the prompt subject from the annotated tags, falling back to the first tag."""
    notes = transform(
        array_compact(tag_infos),
        lambda note: array_join(array(note["tag"], note["info"]), "：", ""),
    )
    joined_notes = when(size(notes) > 0, array_join(notes, "、"))
    return coalesce(joined_notes, build_subject(writing_type, tags))


def variant(writing_type: Column, tag_infos: Column) -> Column:
    """Select the template variant for a task."""
    has_note = exists(tag_infos, lambda note: note["info"] != "")
    return when((writing_type == "argumentative") & has_note, TOPIC).otherwise(PLAIN)


def tag_list(tags: Column) -> Column:
    """Format the tags as a comma-separated list, each wrapped in backticks."""
    quoted = transform(or_empty(tags), lambda tag: concat(lit("`"), tag, lit("`")))
    return array_join(quoted, ", ")


def render_template(template: Column, subject: Column, tags: Column) -> Column:
    """Substitute `{subject}` and `{tags}`. Placeholders in the inserted values are not expanded."""
    parts = transform(
        split(template, r"\{subject\}"), lambda part: replace(part, lit("{tags}"), tags)
    )
    return call_function("array_join", parts, subject)
