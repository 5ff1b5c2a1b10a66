-- uses: scored_responses
SELECT response_id, phq9_total,
       list_transform([COLUMNS(* EXCLUDE (response_id, phq9_total))::DOUBLE],
                      lambda x: if(NOT isnan(x), x, 0))[1] AS '\0'
FROM (
    SELECT response_id, phq9_total,
           age, age * age AS age_squared,
           list_position(['female', 'male', 'transgender'], sex) - 1 AS sex_encoded,
           happiness_score, happiness_score * happiness_score AS happiness_squared,
           phq_day, phq_day::DOUBLE * phq_day AS day_squared,
           list_position(['morning', 'midday', 'evening'], period_name) - 1 AS period_encoded,
           q10, q10 * q10 AS q10_squared, q11, q11 * q11 AS q11_squared,
           q12, q12 * q12 AS q12_squared, q13, q13 * q13 AS q13_squared,
           q14, q14 * q14 AS q14_squared, q15, q15 * q15 AS q15_squared,
           q16, q16 * q16 AS q16_squared, q17, q17 * q17 AS q17_squared,
           q18, q18 * q18 AS q18_squared, q19, q19 * q19 AS q19_squared,
           q20, q20 * q20 AS q20_squared, q21, q21 * q21 AS q21_squared,
           q22, q22 * q22 AS q22_squared, q23, q23 * q23 AS q23_squared,
           q24, q24 * q24 AS q24_squared, q25, q25 * q25 AS q25_squared,
           q26, q26 * q26 AS q26_squared, q27, q27 * q27 AS q27_squared,
           q28, q28 * q28 AS q28_squared, q29, q29 * q29 AS q29_squared,
           q30, q30 * q30 AS q30_squared, q31, q31 * q31 AS q31_squared,
           q32, q32 * q32 AS q32_squared, q33, q33 * q33 AS q33_squared,
           q34, q34 * q34 AS q34_squared, q35, q35 * q35 AS q35_squared,
           q36, q36 * q36 AS q36_squared, q37, q37 * q37 AS q37_squared,
           q38, q38 * q38 AS q38_squared, q39, q39 * q39 AS q39_squared,
           q40, q40 * q40 AS q40_squared, q41, q41 * q41 AS q41_squared,
           q42, q42 * q42 AS q42_squared, q43, q43 * q43 AS q43_squared,
           q44, q44 * q44 AS q44_squared, q45, q45 * q45 AS q45_squared,
           q46, q46 * q46 AS q46_squared, q47, q47 * q47 AS q47_squared,
           age * happiness_score AS age_happiness_interaction,
           sex_encoded * happiness_score AS sex_happiness_interaction
    FROM scored_responses
)
