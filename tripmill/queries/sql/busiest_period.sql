SELECT label AS period, total::BIGINT AS total
FROM question_rankings
WHERE question = 'busiest_period' AND place = 1
