-- uses: personal_bests
SELECT * FROM personal_bests
