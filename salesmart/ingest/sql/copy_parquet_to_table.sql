-- A copy holds exactly the staged bars.
SELECT * FROM staged_bars
