-- uses: described_posts
SELECT class_label, n_posts,
       sum(n_posts) OVER () / (count(*) OVER () * n_posts) AS balanced_weight,
       if(class_label = 1, (sum(n_posts) OVER () - n_posts) / n_posts, 1) AS boosting_weight
FROM (SELECT class_label, count(*) AS n_posts FROM described_posts GROUP BY class_label)
