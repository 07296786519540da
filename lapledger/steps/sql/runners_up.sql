-- uses: played_summaries
SELECT map_name, second_user, gap FROM played_summaries
