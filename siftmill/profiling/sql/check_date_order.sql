-- uses: finding_counts
FROM finding_counts WHERE check_name = 'out_of_order'
