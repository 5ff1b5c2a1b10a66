"""English and Chinese lexicons used in the study."""

# Stop words removed from texts that contain no Chinese characters.
ENGLISH_STOP_WORDS = tuple(
    "the a an and or but in on at to for with by from as is are was were be been being".split()
)

# Maps whole tokens to their canonical form.
SYNONYMS = {
    "轻生": "自杀",
    "寻短见": "自杀",
    "自寻短见": "自杀",
    "结束生命": "自杀",
    "了结生命": "自杀",
    "自我了断": "自杀",
    "情绪低落": "抑郁",
    "心情低落": "抑郁",
    "郁郁寡欢": "抑郁",
    "闷闷不乐": "抑郁",
    "depressed": "depression",
    "sad": "depression",
    "unhappy": "depression",
    "melancholy": "depression",
}

# Phrases that signal suicide risk; they are matched as substrings of the cleaned text.
RISK_KEYWORDS = (
    "自杀",
    "轻生",
    "寻短见",
    "自寻短见",
    "结束生命",
    "了结生命",
    "自我了断",
    "自杀倾向",
    "自杀意念",
    "自杀行为",
    "自杀未遂",
    "suicide",
    "kill myself",
    "end my life",
    "take my life",
    "commit suicide",
    "die by suicide",
    "suicidal",
    "suicidality",
)

# Lexicons for the sentiment, first-person and negation scores; matched as whole tokens.
POSITIVE_WORDS = tuple("happy good great love joy 开心 快乐 高兴 美好".split())
NEGATIVE_WORDS = tuple("sad bad terrible hate pain 伤心 难过 痛苦 糟糕".split())
FIRST_PERSON_WORDS = tuple("i me my mine myself 我 我的 我自己".split())
NEGATION_WORDS = tuple(
    "not no never none nobody nothing nowhere neither nor 不 没 没有 别 不要 未 非".split()
)

# Categories used to summarise vocabulary terms and their importance.
WORD_CATEGORIES = {
    "death": tuple(
        "die kill end death suicide dead dying suicidal murder grave funeral bury corpse "
        "hanging hang overdose cut bleed".split()
    ),
    "negation": tuple(
        "dont cant not never nothing no neither nor without none hardly barely wont wouldnt "
        "couldnt shouldnt doesnt didnt hasnt hadnt isnt arent wasnt".split()
    ),
    "first_person": tuple(
        "i my me myself mine im ive ill id we our us ourselves".split()
    ),
    "emotion": tuple(
        "feel pain sad hate hurt alone lonely hopeless worthless cry afraid scared depressed "
        "anxiety anxious suffering misery empty numb tired exhausted angry rage guilt shame "
        "despair broken lost dark sorrow".split()
    ),
}
