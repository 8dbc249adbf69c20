SELECT * FROM question_rankings
