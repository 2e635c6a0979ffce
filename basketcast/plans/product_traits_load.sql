SELECT child_product_code AS product_code, food, combo, beverage, has_meat, beef, chicken, beans, cheese,
       potatoes, pork, egg, price_lt_2, price_2_4, price_4_6, price_6_8, price_8_10, price_ge_10
FROM product_traits
