"""Chinese display labels for report values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moodmill.functions.numeric import map_labels
from moodmill.operators.columns import get_existing_columns

# Values of the sex column.
SEX_LABELS = {"female": "女性", "male": "男性", "transgender": "跨性别"}

# Severity levels of the PHQ-9 total score.
SEVERITY_LABELS = {
    "normal": "正常",
    "mild": "轻度抑郁",
    "moderate": "中度抑郁",
    "severe": "重度抑郁",
}

# The symptom measured by each PHQ-9 item.
ITEM_LABELS = {
    "phq1": "兴趣低落",
    "phq2": "情绪低落",
    "phq3": "睡眠问题",
    "phq4": "疲劳/精力差",
    "phq5": "食欲问题",
    "phq6": "自责/无价值感",
    "phq7": "注意力不集中",
    "phq8": "动作/言语问题",
    "phq9": "自杀意念",
}

# The six text statistics.
STATISTIC_LABELS = {
    "text_length_scaled": "文本长度",
    "suicide_keyword_count_scaled": "自杀关键词数量",
    "sentiment_score_scaled": "情感得分",
    "emotion_intensity_scaled": "情绪强度",
    "first_person_ratio_scaled": "第一人称占比",
    "negative_word_ratio_scaled": "消极词占比",
}

# Feature categories.
CATEGORY_LABELS = {
    "death": "死亡相关词",
    "negation": "否定词",
    "first_person": "第一人称代词",
    "emotion": "情感/痛苦词",
    "statistics": "统计特征",
    "other": "其他词",
}

# Risk tiers of post clusters.
TIER_LABELS = {"high": "高风险", "medium": "中风险", "low": "低风险"}

LABELS_BY_COLUMN = {
    "sex": SEX_LABELS,
    "depression_severity": SEVERITY_LABELS,
    "item_a": ITEM_LABELS,
    "item_b": ITEM_LABELS,
    "feature": STATISTIC_LABELS,
    "category": CATEGORY_LABELS,
    "risk_tier": TIER_LABELS,
}


def apply_chinese_labels(report: DataFrame) -> DataFrame:
    """Replace report values with their Chinese labels, leaving unmapped values unchanged."""
    columns = get_existing_columns(report, list(LABELS_BY_COLUMN))
    return report.withColumns(
        {name: map_labels(name, LABELS_BY_COLUMN[name]) for name in columns}
    )
