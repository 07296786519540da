-- uses: played_summaries
SELECT map_name, username, untied FROM played_summaries
