-- uses: item_outcomes
SELECT * EXCLUDE (purchase_month, outcome), outcome AS reason FROM item_outcomes WHERE outcome <> 'published'
