-- uses: posts_clean_text
SELECT post_id, (p - n) / t AS sentiment_score, (p + n) / t AS emotion_intensity,
       personal / t AS first_person_ratio, negating / t AS negative_word_ratio
FROM (
    SELECT post_id,
           count(*) AS t,
           count(*) FILTER (word IN ('happy', 'good', 'great', 'love', 'joy', '开心', '快乐', '高兴', '美好')) AS p,
           count(*) FILTER (word IN ('sad', 'bad', 'terrible', 'hate', 'pain', '伤心', '难过', '痛苦', '糟糕')) AS n,
           count(*) FILTER (lower(word) IN ('i', 'me', 'my', 'mine', 'myself', '我', '我的', '我自己')) AS personal,
           count(*) FILTER (lower(word) IN ('not', 'no', 'never', 'none', 'nobody', 'nothing', 'nowhere',
                                            'neither', 'nor', '不', '没', '没有', '别', '不要', '未', '非')) AS negating
    FROM (SELECT post_id, unnest(string_split(clean_text, ' ')) AS word FROM posts_clean_text)
    GROUP BY post_id
)
