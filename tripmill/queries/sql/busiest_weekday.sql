SELECT label AS day, total::BIGINT AS total
FROM question_rankings
WHERE question = 'busiest_weekday' AND place = 1
