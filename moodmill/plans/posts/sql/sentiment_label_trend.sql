-- uses: described_posts
SELECT post_id, sentiment_score, class_label, slope, y_mean - slope * x_mean AS intercept,
       intercept + slope * sentiment_score AS fitted
FROM (
    SELECT *, avg(class_label) OVER () AS y_mean, avg(sentiment_score) OVER () AS x_mean,
           if(min(sentiment_score) OVER () < max(sentiment_score) OVER (),
              regr_slope(class_label, sentiment_score) OVER (), 0) AS slope
    FROM described_posts
)
