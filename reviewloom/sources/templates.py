"""Default prompt templates. Each requests a writing guide rather than a finished text."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.functions.prompts import PLAIN, TOPIC
from reviewloom.schemas import schema_of

_BASE_TEMPLATE = (
    "一位读者打算写%s，题材是「{subject}」。请为这位读者列一份动笔指南，不要替人写出成品。\n"
    "读者从书评里挑出的词语：{tags}\n"
    "指南请依次回答：\n%s\n"
    "最后逐一说明 {tags} 适合放在哪里，与「{subject}」有什么关系。"
)

# Maps (writing type, variant) to the genre and the questions that its guide should answer.
_WRITING_GUIDES = {
    ("narrative", PLAIN): (
        "一篇记叙文",
        "哪件事最值得讲？",
        "从哪一刻讲起，在哪里收住？",
        "哪些细节要放大？",
    ),
    ("expository", PLAIN): (
        "一篇说明文",
        "外行最容易误会什么？",
        "按什么次序讲最清楚？",
        "用哪些例子和数字？",
    ),
    ("argumentative", PLAIN): (
        "一篇议论文",
        "观点怎样用一句话说清？",
        "靠哪些理由支撑？",
        "怎样回应反对意见？",
    ),
    ("argumentative", TOPIC): (
        "一篇命题议论文",
        "题目到底在问什么？",
        "有哪几种立场可选？",
        "各自该怎样论证？",
    ),
    ("descriptive", PLAIN): (
        "一篇描写文",
        "站在哪里观察？",
        "能看到、听到、闻到什么？",
        "想留下怎样的气氛？",
    ),
    ("commentary", PLAIN): (
        "一篇评论",
        "拿什么尺度来衡量？",
        "长处和短处各有什么凭据？",
        "怎样下结论才公允？",
    ),
    ("creative_poetry", PLAIN): (
        "一首诗",
        "哪个意象能贯穿全诗？",
        "怎样分节和停顿？",
        "哪些话留着不说更好？",
    ),
    ("creative_novel", PLAIN): (
        "一篇小说",
        "主人公想要什么，被什么挡住？",
        "由谁来讲述？",
        "转折安排在哪里？",
    ),
    ("creative_script", PLAIN): (
        "一个剧本",
        "冲突发生在谁和谁之间？",
        "分成哪几场？",
        "台词和动作怎样分工？",
    ),
}


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the default rows for the `prompt_templates` table."""
    rows = [
        (
            *key,
            _BASE_TEMPLATE
            % (
                genre,
                "\n".join(
                    f"{n}. {question}" for n, question in enumerate(questions, 1)
                ),
            ),
        )
        for key, (genre, *questions) in _WRITING_GUIDES.items()
    ]
    return spark.createDataFrame(rows, schema_of("prompt_templates"))
