SELECT label AS a, total::BIGINT AS tot
FROM question_rankings
WHERE question = 'busiest_season' AND place = 1
