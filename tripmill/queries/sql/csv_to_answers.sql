SELECT question, label AS answer, total FROM question_rankings WHERE place = 1
