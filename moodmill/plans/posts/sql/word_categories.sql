-- The words by which vocabulary terms are summarised, with their category.
SELECT category, unnest(regexp_extract_all(words, '[a-z]+')) AS word
FROM (VALUES
    ('death', 'die kill end death suicide dead dying suicidal murder grave funeral bury corpse
               hanging hang overdose cut bleed'),
    ('negation', 'dont cant not never nothing no neither nor without none hardly barely wont wouldnt
                  couldnt shouldnt doesnt didnt hasnt hadnt isnt arent wasnt'),
    ('first_person', 'i my me myself mine im ive ill id we our us ourselves'),
    ('emotion', 'feel pain sad hate hurt alone lonely hopeless worthless cry afraid scared depressed
                 anxiety anxious suffering misery empty numb tired exhausted angry rage guilt shame
                 despair broken lost dark sorrow')
) lists(category, words)
