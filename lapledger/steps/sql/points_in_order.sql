-- uses: played_summaries
SELECT map_name, points_str FROM played_summaries
