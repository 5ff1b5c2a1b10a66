-- The phrases that signal suicide risk.
SELECT unnest([
    '自杀', '轻生', '寻短见', '自寻短见', '结束生命', '了结生命', '自我了断', '自杀倾向', '自杀意念', '自杀行为', '自杀未遂',
    'suicide', 'kill myself', 'end my life', 'take my life', 'commit suicide', 'die by suicide',
    'suicidal', 'suicidality'
]) AS keyword
