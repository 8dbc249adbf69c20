SELECT label AS zo, total FROM question_rankings WHERE question = 'top_revenue_zone' AND place = 1
