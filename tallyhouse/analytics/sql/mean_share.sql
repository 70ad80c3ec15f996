-- The mean of vshare to two places. Summing whole millionths makes a tie exact.
round(sum(round(vshare * 1e6)) / (count(vshare) * 1e4)) / 100
