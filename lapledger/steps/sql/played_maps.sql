-- uses: played_summaries
SELECT * FROM played_summaries
